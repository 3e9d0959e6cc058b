-- The copy equals the source table.
SELECT * FROM appointments
