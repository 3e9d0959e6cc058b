-- Primary diagnosis lines of inpatient (area 03) attentions, in the month of the attention's earliest parseable date.
WITH att AS (
    SELECT ateemeoricenasicod, ateemecenasicod, ateemeactmednum, ateemesecnum,
           min(try_strptime(ateemefec, '%d-%m-%Y')::DATE) AS dia
    FROM attentions
    WHERE ateemearehoscod = '03'
    GROUP BY ALL
)
SELECT d.ateemeoricenasicod, d.ateemecenasicod, d.ateemeactmednum, d.ateemesecnum,
       d.diagcod, d.ateemediagord, strftime(a.dia, '%Y%m') AS periodo, strftime(a.dia, '%Y') AS anio
FROM emergency_diagnoses d
JOIN att a ON a.ateemeoricenasicod = d.ateemeoricenasicod AND a.ateemecenasicod = d.ateemecenasicod
          AND a.ateemeactmednum = d.ateemeactmednum AND a.ateemesecnum = d.ateemesecnum
WHERE d.ateemediagord = '1' AND a.dia IS NOT NULL
