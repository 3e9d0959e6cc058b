-- Appointments rows 2001 to 3000 in order of number, origin and then every column.
SELECT * FROM appointments
ORDER BY acto_med NULLS FIRST, cod_oricentro NULLS FIRST, cod_centro NULLS FIRST, cod_area NULLS FIRST,
         cod_servicio NULLS FIRST, cod_actividad NULLS FIRST, cod_subactividad NULLS FIRST,
         cod_tipdoc_medico NULLS FIRST, cod_doc_medico NULLS FIRST, fecha_solicitud NULLS FIRST,
         fecha_creacion NULLS FIRST, fecha_cita NULLS FIRST, horaini NULLS FIRST, horafin NULLS FIRST,
         cod_estado_cita NULLS FIRST, cod_tipo_cita NULLS FIRST, cod_tipo_paciente NULLS FIRST,
         doc_paciente NULLS FIRST, anio_edad NULLS FIRST, sexo NULLS FIRST, anio NULLS FIRST,
         periodo NULLS FIRST
LIMIT 1000 OFFSET 2000
