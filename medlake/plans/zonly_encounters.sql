-- Encounters whose only primary line of the month is a no-show code, with secondary lines.
SELECT atenamboricenasicod, atenambcenasicod, atenambnum, periodo
FROM diagnoses
GROUP BY atenamboricenasicod, atenambcenasicod, atenambnum, periodo
HAVING sum(CASE WHEN atenambdiagord = 1 AND (diagcod LIKE 'Z75.%' OR diagcod LIKE 'Z53.%')
                THEN 1 ELSE 0 END) = 1
   AND max(atenambdiagord) > 1
