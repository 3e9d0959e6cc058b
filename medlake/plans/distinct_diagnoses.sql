-- Diagnosis lines with exact duplicates removed.
SELECT DISTINCT atenamboricenasicod, atenambcenasicod, atenambnum, diagcod, atenambdiagord,
       atenambtipodiagcod, anio, periodo
FROM diagnoses
