-- Patients present in emergency care per facility and day, the most at one moment and the mean.
WITH stays AS (
    SELECT admemeoricenasicod AS o, admemecenasicod AS c,
           try_strptime(admemeadmfec || ' ' || admemeadmhor, '%d-%m-%Y %H:%M:%S') AS began,
           try_strptime(admemealtadmfec || ' ' || admemealtadmhor, '%d-%m-%Y %H:%M:%S') AS ended
    FROM admissions WHERE admemearehoscod = '02' AND actmedestregcod = '1'
),
parts AS (
    SELECT o, c, dia::DATE AS dia, greatest(began, dia) AS began, least(ended, dia + INTERVAL 1 DAY) AS ended
    FROM (SELECT *, unnest(generate_series(date_trunc('day', began), ended - INTERVAL 1 SECOND, INTERVAL 1 DAY)) AS dia
          FROM stays WHERE ended > began AND ended <= began + INTERVAL 365 DAY)
),
present AS (
    SELECT m.o, m.c, m.dia, m.began AS hora, count(*) AS n
    FROM (SELECT DISTINCT o, c, dia, began FROM parts) AS m
    JOIN parts AS p ON p.o = m.o AND p.c = m.c AND p.dia = m.dia AND p.began <= m.began AND p.ended > m.began
    GROUP BY ALL
),
peak AS (SELECT * FROM present QUALIFY row_number() OVER (PARTITION BY o, c, dia ORDER BY n DESC, hora) = 1)
SELECT o, c, dia, count(*), any_value(n), any_value(hora), sum(epoch(ended - began)) / 86400
FROM parts JOIN peak USING (o, c, dia) GROUP BY o, c, dia
