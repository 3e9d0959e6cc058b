-- Visits with their same-month primary diagnosis lines, kept when none.
SELECT v.anio, v.periodo, v.cod_oricentro, v.cod_centro, v.acto_med, v.cod_servicio,
       v.cod_actividad, v.cod_subactividad, v.dni_medico, v.doc_paciente, v.fecha_atencion,
       v.anio_edad, v.sexo, v.cas_adscripcion,
       d.diagcod AS cod_diag, d.atenambtipodiagcod AS cod_tipo_diag
FROM visits v
LEFT JOIN diagnoses d
  ON d.atenambdiagord = 1 AND d.atenamboricenasicod = v.cod_oricentro
 AND d.atenambcenasicod = v.cod_centro AND d.atenambnum = v.acto_med AND d.periodo = v.periodo
