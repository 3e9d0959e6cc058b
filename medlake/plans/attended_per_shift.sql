-- Attended consultation appointments per shift key.
SELECT cod_oricentro, cod_centro, cod_area, cod_servicio, cod_actividad, cod_subactividad,
       cod_tipdoc_medico, cod_doc_medico, fecha_cita, horaini, horafin, CAST(count(*) AS INTEGER) AS ate
FROM appointments
WHERE cod_estado_cita = '4' AND cod_actividad = '91'
GROUP BY ALL
