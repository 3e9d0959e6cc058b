-- Outpatient activity keys without a standard variable, and emergency unit keys without a standard unit.
WITH att AS (
    SELECT t.ateemecenasicod AS cod_centro, m.admemdtopemecod AS cod_topico, a.admemeemecod AS cod_emergencia,
           x.cod_estandar
    FROM attentions t
    JOIN admissions a ON a.admemeoricenasicod = t.ateemeoricenasicod AND a.admemecenasicod = t.ateemecenasicod
                     AND a.admemeactmednum = t.ateemeactmednum AND a.periodo = t.periodo
                     AND a.actmedestregcod = '1'
    JOIN emergency_diagnoses d ON d.ateemeoricenasicod = t.ateemeoricenasicod
                              AND d.ateemecenasicod = t.ateemecenasicod
                              AND d.ateemeactmednum = t.ateemeactmednum
                              AND d.ateemesecnum = t.ateemesecnum AND d.ateemediagord = '1'
    LEFT JOIN movements m ON m.admemeoricenasicod = t.ateemeoricenasicod AND m.admemecenasicod = t.ateemecenasicod
                         AND m.admemeactmednum = t.ateemeactmednum AND m.periodo = t.periodo
                         AND m.admemdsecnum = t.ateememovsecnum
    LEFT JOIN emergency_crosswalk x ON x.cod_centro = t.ateemecenasicod AND x.cod_topico = m.admemdtopemecod
                                   AND x.cod_emergencia = a.admemeemecod
    WHERE t.ateemearehoscod = '02'
)
SELECT DISTINCT 'outpatient' AS kind, v.cod_centro, v.cod_actividad, v.cod_subactividad, v.cod_servicio,
       CAST(NULL AS VARCHAR) AS cod_topico, CAST(NULL AS VARCHAR) AS cod_emergencia
FROM visits v
LEFT JOIN crosswalk x ON x.cod_actividad = v.cod_actividad AND x.cod_subactividad = v.cod_subactividad
                     AND x.cod_servicio = v.cod_servicio
WHERE v.cod_actividad = '91' AND x.cod_variable IS NULL
UNION
SELECT DISTINCT 'emergency', cod_centro, NULL, NULL, NULL, cod_topico, cod_emergencia
FROM att WHERE cod_estandar IS NULL AND cod_topico IS NOT NULL
