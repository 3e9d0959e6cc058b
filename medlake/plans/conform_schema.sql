-- Rule violations of visits against its declared schema.
SELECT 'cod_oricentro' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE cod_oricentro IS NULL) AS violations FROM visits
UNION ALL SELECT 'cod_centro', 'not_null', count(*) FILTER (WHERE cod_centro IS NULL) FROM visits
UNION ALL SELECT 'cod_centro', 'max_length', count(*) FILTER (WHERE length(cod_centro) > 3) FROM visits
UNION ALL SELECT 'acto_med', 'not_null', count(*) FILTER (WHERE acto_med IS NULL) FROM visits
UNION ALL SELECT 'fecha_atencion', 'not_null', count(*) FILTER (WHERE fecha_atencion IS NULL) FROM visits
UNION ALL SELECT 'doc_paciente', 'not_null', count(*) FILTER (WHERE doc_paciente IS NULL) FROM visits
UNION ALL SELECT 'doc_paciente', 'max_length', count(*) FILTER (WHERE length(doc_paciente) > 8) FROM visits
UNION ALL SELECT 'dni_medico', 'not_null', count(*) FILTER (WHERE dni_medico IS NULL) FROM visits
UNION ALL SELECT 'dni_medico', 'max_length', count(*) FILTER (WHERE length(dni_medico) > 8) FROM visits
UNION ALL SELECT 'anio_edad', 'range', count(*) FILTER (WHERE anio_edad < 0 OR anio_edad > 120) FROM visits
UNION ALL SELECT 'cod_cond_trab', 'absent', count(*) FROM visits
