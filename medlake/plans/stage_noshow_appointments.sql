-- Appointments filed under the repaired request date.
WITH d AS (
    SELECT *, CASE WHEN fecha_solicitud IS NULL OR fecha_solicitud = DATE '0001-01-01'
                        OR fecha_solicitud < CAST(fecha_creacion AS DATE)
                   THEN CAST(fecha_creacion AS DATE) ELSE fecha_solicitud END AS fecha_analisis
    FROM appointments
)
SELECT cod_oricentro, cod_centro, acto_med, cod_area, cod_servicio, cod_actividad, cod_subactividad,
       cod_tipdoc_medico, cod_doc_medico, fecha_solicitud, fecha_creacion, fecha_cita, horaini, horafin,
       cod_estado_cita, cod_tipo_cita, cod_tipo_paciente, doc_paciente, anio_edad, sexo, fecha_analisis,
       CAST(cod_estado_cita = '4' AS INTEGER) AS atendida,
       strftime(fecha_analisis, '%Y') AS anio, strftime(fecha_analisis, '%Y%m') AS periodo
FROM d WHERE fecha_analisis IS NOT NULL
