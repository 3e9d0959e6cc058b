-- The attention with the smallest numeric sequence of each encounter.
WITH n AS (
    SELECT *, row_number() OVER (
               PARTITION BY ateemeoricenasicod, ateemecenasicod, ateemeactmednum
               ORDER BY CAST(trim(ateemesecnum) AS BIGINT)) AS rn
    FROM attentions
    WHERE regexp_full_match(trim(ateemesecnum), '[0-9]{1,18}')
)
SELECT ateemeoricenasicod, ateemecenasicod, ateemeactmednum, ateemesecnum, ateememovsecnum,
       ateemearehoscod, ateemepriatecod, ateemefec, ateemehor, cod_tipdoc_paciente, doc_paciente,
       anio_edad, sexo, anio, periodo
FROM n WHERE rn = 1
