-- Emergency attentions per facility, day and care unit.
WITH units AS (
    SELECT DISTINCT admemeoricenasicod AS o, admemecenasicod AS c, admemeactmednum AS a, admemdsecnum AS s,
           admemdtopemecod AS unit
    FROM movements WHERE admemdtopemecod IS NOT NULL
)
SELECT ateemeoricenasicod, ateemecenasicod, try_strptime(ateemefec, '%d-%m-%Y')::DATE AS fecha, unit, count(*)
FROM attentions LEFT JOIN units
  ON o = ateemeoricenasicod AND c = ateemecenasicod AND a = ateemeactmednum AND s = ateememovsecnum
WHERE ateemearehoscod = '02' AND try_strptime(ateemefec, '%d-%m-%Y') IS NOT NULL
GROUP BY ALL
