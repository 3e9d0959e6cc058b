-- Draft stay report: any coded line of the month, hours padded to six digits.
WITH l AS (
    SELECT d.ateemeoricenasicod AS o, d.ateemecenasicod AS c, d.ateemeactmednum AS n, t.periodo AS p,
           d.diagcod, TRY_CAST(d.ateemesecnum AS BIGINT) AS seq
    FROM emergency_diagnoses d
    JOIN attentions t ON t.ateemeoricenasicod = d.ateemeoricenasicod
                     AND t.ateemecenasicod = d.ateemecenasicod
                     AND t.ateemeactmednum = d.ateemeactmednum
                     AND t.ateemesecnum = d.ateemesecnum
    WHERE d.diagcod IS NOT NULL
),
b AS (
    SELECT *, row_number() OVER (PARTITION BY o, c, n, p ORDER BY seq DESC, diagcod ASC) AS rn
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
                     try_strptime(admemeadmfec || ' ' || coalesce(admemeadmhor, '00:00:00'), '%d-%m-%Y %H:%M:%S'),
                     try_strptime(admemealtadmfec || ' ' || coalesce(admemealtadmhor, '00:00:00'), '%d-%m-%Y %H:%M:%S')) AS s
    FROM a JOIN b ON b.rn = 1 AND b.o = a.admemeoricenasicod AND b.c = a.admemecenasicod
                 AND b.n = a.admemeactmednum AND b.p = a.periodo
),
k AS (
    -- hundredths of an hour, truncated toward zero
    SELECT *, CAST(trunc(s / 36.0) AS BIGINT) AS ch FROM j
)
SELECT admemeoricenasicod AS cod_oricentro, admemecenasicod AS cod_centro, anio, periodo, cod_estandar,
       actmedtipopacicod AS cod_tipo_paciente, actmedarehoscod AS cod_area,
       actmedservhoscod AS cod_servicio, tipoparecod AS cod_tipo_parentesco,
       admemeactmednum AS acto_med, admemeadmfec AS fecha_admision, admemeadmhor AS hora_admision,
       admemealtadmfec AS fecha_alta, admemealtadmhor AS hora_alta_adm, cod_diag_emer,
       CASE WHEN ch IS NOT NULL THEN
            (CASE WHEN ch < 0 THEN '-' ELSE '' END) || lpad(CAST(abs(ch) // 100 AS VARCHAR), 6, '0') || ':' ||
            lpad(CAST(CAST(round((abs(ch) % 100) * 60 / 100.0) AS BIGINT) AS VARCHAR), 2, '0')
       END AS estancia_horas,
       CASE WHEN ch <= 2400 THEN 2 ELSE 1 END AS rango_estancia
FROM k
