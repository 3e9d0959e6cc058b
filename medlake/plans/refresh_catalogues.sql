-- The crosswalk as refreshed: every source row, names lower-cased.
SELECT * FROM crosswalk
