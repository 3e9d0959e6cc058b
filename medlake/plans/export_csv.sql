-- Appointments as CSV text: dates yyyy-MM-dd, timestamps yyyy-MM-dd HH:mm:ss, NULL empty.
SELECT cod_oricentro, cod_centro, CAST(acto_med AS VARCHAR), cod_area, cod_servicio, cod_actividad,
       cod_subactividad, cod_tipdoc_medico, cod_doc_medico,
       strftime(fecha_solicitud, '%Y-%m-%d'), strftime(fecha_creacion, '%Y-%m-%d %H:%M:%S'),
       strftime(fecha_cita, '%Y-%m-%d'), strftime(horaini, '%Y-%m-%d %H:%M:%S'),
       strftime(horafin, '%Y-%m-%d %H:%M:%S'), cod_estado_cita, cod_tipo_cita, cod_tipo_paciente,
       doc_paciente, CAST(anio_edad AS VARCHAR), sexo, anio, periodo
FROM appointments
