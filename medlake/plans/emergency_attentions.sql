-- Attentions of active admissions of the same month with primary diagnosis and standard unit.
SELECT t.ateemeoricenasicod AS cod_oricentro, t.ateemecenasicod AS cod_centro, t.anio, t.periodo,
       m.admemdtopemecod AS cod_topico, t.ateemeactmednum AS acto_med, t.ateemefec AS fecha_aten,
       t.ateemehor AS hora_aten, a.actmedtipopacicod AS cod_tipo_paciente,
       t.ateemepriatecod AS cod_prioridad, d.diagcod AS cod_diagnostico, a.admemeemecod AS cod_emergencia,
       t.ateemesecnum AS secuen_aten, t.ateemearehoscod AS cod_area, x.cod_estandar,
       t.cod_tipdoc_paciente, t.doc_paciente, t.anio_edad, t.sexo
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
