-- Primary diagnosis on the highest attention sequence of each admission.
WITH l AS (
    SELECT d.ateemeoricenasicod AS o, d.ateemecenasicod AS c, d.ateemeactmednum AS n, d.diagcod,
           TRY_CAST(d.ateemesecnum AS BIGINT) AS seq
    FROM emergency_diagnoses d
    JOIN attentions t ON t.ateemeoricenasicod = d.ateemeoricenasicod
                     AND t.ateemecenasicod = d.ateemecenasicod
                     AND t.ateemeactmednum = d.ateemeactmednum
                     AND t.ateemesecnum = d.ateemesecnum
    WHERE d.ateemediagord = '1'
),
b AS (
    SELECT *, row_number() OVER (PARTITION BY o, c, n ORDER BY seq DESC, diagcod ASC NULLS LAST) AS rn
    FROM l WHERE seq IS NOT NULL
)
SELECT a.admemeoricenasicod, a.admemecenasicod, a.admemeactmednum, a.periodo, b.diagcod AS cod_diag_emer
FROM admissions a
LEFT JOIN b ON b.rn = 1 AND b.o = a.admemeoricenasicod AND b.c = a.admemecenasicod
           AND b.n = a.admemeactmednum
