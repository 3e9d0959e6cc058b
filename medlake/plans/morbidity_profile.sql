-- Encounters per diagnosis category, ranked within each year and kind of care.
WITH lines AS (
    SELECT anio, 'ce' AS ambito, upper(trim(diagcod)) AS code, (atenamboricenasicod, atenambcenasicod, atenambnum) AS e
    FROM diagnoses WHERE atenambdiagord = 1
    UNION ALL
    SELECT t.anio, CASE ateemearehoscod WHEN '02' THEN 'eme' ELSE 'hos' END, upper(trim(diagcod)),
           (d.ateemeoricenasicod, d.ateemecenasicod, d.ateemeactmednum)
    FROM emergency_diagnoses AS d JOIN attentions AS t
      ON t.ateemeoricenasicod = d.ateemeoricenasicod AND t.ateemecenasicod = d.ateemecenasicod
     AND t.ateemeactmednum = d.ateemeactmednum AND t.ateemesecnum = d.ateemesecnum
    WHERE ateemediagord = '1' AND ateemearehoscod IN ('02', '03')
),
counted AS (
    SELECT anio, ambito, code[1:3] AS categoria, count(DISTINCT e) AS n FROM lines
    WHERE code <> '' AND code <> 'S/COD' AND NOT starts_with(code, 'Z75.') AND NOT starts_with(code, 'Z53.')
    GROUP BY ALL
)
SELECT *, n / sum(n) OVER (PARTITION BY anio, ambito), rank() OVER (PARTITION BY anio, ambito ORDER BY n DESC) FROM counted
