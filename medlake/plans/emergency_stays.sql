-- Observation-room stays with their length, range and last primary diagnosis of the year.
WITH l AS (
    SELECT d.ateemeoricenasicod AS o, d.ateemecenasicod AS c, d.ateemeactmednum AS n, t.anio AS y,
           d.diagcod, TRY_CAST(d.ateemesecnum AS BIGINT) AS seq
    FROM emergency_diagnoses d
    JOIN attentions t ON t.ateemeoricenasicod = d.ateemeoricenasicod
                     AND t.ateemecenasicod = d.ateemecenasicod
                     AND t.ateemeactmednum = d.ateemeactmednum
                     AND t.ateemesecnum = d.ateemesecnum
    WHERE d.ateemediagord = '1'
),
b AS (
    SELECT *, row_number() OVER (PARTITION BY o, c, n, y ORDER BY seq DESC, diagcod ASC NULLS LAST) AS rn
    FROM l WHERE seq IS NOT NULL
),
a AS (
    SELECT a.*, x.cod_estandar
    FROM admissions a
    JOIN emergency_crosswalk x ON x.cod_centro = a.admemecenasicod AND x.cod_topico = a.admemetopemecod
                              AND x.cod_emergencia = a.admemeemecod AND x.cod_estandar = '01'
    WHERE a.admemearehoscod = '02'
),
j AS (
    SELECT a.*, b.diagcod AS cod_diag_emer,
           date_diff('second',
                     try_strptime(admemeadmfec || ' ' || admemeadmhor, '%d-%m-%Y %H:%M:%S'),
                     try_strptime(admemealtadmfec || ' ' || admemealtadmhor, '%d-%m-%Y %H:%M:%S')) AS s
    FROM a JOIN b ON b.rn = 1 AND b.o = a.admemeoricenasicod AND b.c = a.admemecenasicod
                 AND b.n = a.admemeactmednum AND b.y = a.anio
)
SELECT admemeoricenasicod AS cod_oricentro, admemecenasicod AS cod_centro, anio, periodo, cod_estandar,
       actmedtipopacicod AS cod_tipo_paciente, actmedarehoscod AS cod_area,
       actmedservhoscod AS cod_servicio, tipoparecod AS cod_tipo_parentesco,
       admemeactmednum AS acto_med, admemeadmfec AS fecha_admision, admemeadmhor AS hora_admision,
       admemealtadmfec AS fecha_alta, admemealtadmhor AS hora_alta_adm, cod_diag_emer,
       CASE WHEN s >= 0 THEN CAST(s // 3600 AS VARCHAR) || ':' || lpad(CAST((s % 3600) // 60 AS VARCHAR), 2, '0')
            WHEN s < 0 THEN '-' || CAST((-s) // 3600 AS VARCHAR) || ':' || lpad(CAST(((-s) % 3600) // 60 AS VARCHAR), 2, '0')
       END AS estancia_horas,
       CASE WHEN s >= 86400 THEN 1 ELSE 2 END AS rango_estancia
FROM j
WHERE cod_diag_emer IS NOT NULL AND cod_diag_emer <> 'S/COD'
