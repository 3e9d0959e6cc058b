-- Booked consultations of origins 1-7, any state.
SELECT anio, periodo, cod_oricentro, cod_centro, acto_med, cod_servicio, cod_actividad,
       cod_subactividad, cod_doc_medico, doc_paciente, fecha_solicitud, fecha_cita,
       cod_estado_cita, cod_tipo_cita
FROM appointments
WHERE cod_oricentro IN ('1', '2', '3', '4', '5', '6', '7') AND cod_actividad = '91'
