-- Visits with their standard codes (exact text match; unmapped kept).
SELECT v.anio, v.periodo, v.cod_oricentro, v.cod_centro, v.acto_med, v.cod_servicio,
       v.cod_actividad, v.cod_subactividad, v.dni_medico, v.doc_paciente, v.fecha_atencion,
       v.anio_edad, v.sexo, v.cas_adscripcion,
       x.cod_especialidad, x.cod_subespecialidad, x.cod_agrupador, x.cod_variable
FROM visits v
LEFT JOIN crosswalk x
  ON x.cod_actividad = v.cod_actividad AND x.cod_subactividad = v.cod_subactividad
 AND x.cod_servicio = v.cod_servicio
