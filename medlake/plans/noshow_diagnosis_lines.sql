-- Diagnosis lines recording a no-show.
SELECT atenamboricenasicod, atenambcenasicod, atenambnum, diagcod, atenambdiagord,
       atenambtipodiagcod, anio, periodo
FROM diagnoses
WHERE starts_with(diagcod, 'Z75.') OR starts_with(diagcod, 'Z53.')
