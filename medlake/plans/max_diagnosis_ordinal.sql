-- Highest diagnosis ordinal per encounter and month.
SELECT atenamboricenasicod, atenambcenasicod, atenambnum, periodo, max(atenambdiagord) AS max_orden
FROM diagnoses
GROUP BY atenamboricenasicod, atenambcenasicod, atenambnum, periodo
