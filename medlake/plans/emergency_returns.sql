-- Emergency admissions within 72 hours of the same patient's latest earlier discharge.
WITH numbered AS (
    SELECT *, try_cast(trim(ateemesecnum) AS HUGEINT) AS n FROM attentions
    WHERE regexp_full_match(trim(ateemesecnum), '[0-9]+')
),
patient AS (
    SELECT ateemeoricenasicod AS o, ateemecenasicod AS c, ateemeactmednum AS a, min(doc_paciente) AS doc
    FROM numbered AS x
    WHERE n = (SELECT min(n) FROM numbered AS y WHERE y.ateemeoricenasicod = x.ateemeoricenasicod
               AND y.ateemecenasicod = x.ateemecenasicod AND y.ateemeactmednum = x.ateemeactmednum)
    GROUP BY ALL
),
stays AS (
    SELECT o, c, a, doc,
           try_strptime(admemeadmfec || ' ' || admemeadmhor, '%d-%m-%Y %H:%M:%S') AS began,
           try_strptime(admemealtadmfec || ' ' || admemealtadmhor, '%d-%m-%Y %H:%M:%S') AS ended
    FROM admissions JOIN patient
      ON o = admemeoricenasicod AND c = admemecenasicod AND a = admemeactmednum
    WHERE admemearehoscod = '02' AND actmedestregcod = '1' AND doc IS NOT NULL
)
SELECT n.o, n.c, n.a, strftime(n.began, '%Y%m'), n.doc, n.began, p.o, p.c, p.a, p.ended,
       epoch(n.began - p.ended) / 3600.0 AS horas
FROM stays AS n JOIN stays AS p
  ON n.doc = p.doc AND (n.o, n.c, n.a) <> (p.o, p.c, p.a) AND p.ended >= p.began
 AND n.began >= p.ended AND n.began <= p.ended + INTERVAL 72 HOUR
QUALIFY row_number() OVER (PARTITION BY n.o, n.c, n.a ORDER BY p.ended DESC, p.a DESC, p.o DESC, p.c DESC) = 1
