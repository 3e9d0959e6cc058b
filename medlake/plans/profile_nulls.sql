-- NULLs per feature column, all rows and clean rows.
WITH clean AS (
SELECT desercion, cod_actividad, CAST(trim(anio_edad) AS INTEGER) AS anio_edad, sexo, cod_servicio,
       cod_subactividad, dia_semana, mes, es_fin_semana
FROM noshow_features
WHERE desercion IS NOT NULL AND cod_actividad IS NOT NULL AND anio_edad IS NOT NULL AND sexo IS NOT NULL
  AND cod_servicio IS NOT NULL AND cod_subactividad IS NOT NULL AND dia_semana IS NOT NULL
  AND mes IS NOT NULL AND es_fin_semana IS NOT NULL
  AND regexp_full_match(trim(anio_edad), '[0-9]+')
  AND CAST(trim(anio_edad) AS DECIMAL(38,0)) > 0 AND CAST(trim(anio_edad) AS DECIMAL(38,0)) < 110
)
SELECT p.column_name, p.null_count, (SELECT count(*) FROM noshow_features) AS rows_total,
       (SELECT count(*) FROM clean) AS rows_clean
FROM (SELECT 'desercion' AS column_name, count(*) FILTER (WHERE desercion IS NULL) AS null_count FROM noshow_features
UNION ALL SELECT 'cod_actividad' AS column_name, count(*) FILTER (WHERE cod_actividad IS NULL) AS null_count FROM noshow_features
UNION ALL SELECT 'anio_edad' AS column_name, count(*) FILTER (WHERE anio_edad IS NULL) AS null_count FROM noshow_features
UNION ALL SELECT 'sexo' AS column_name, count(*) FILTER (WHERE sexo IS NULL) AS null_count FROM noshow_features
UNION ALL SELECT 'cod_servicio' AS column_name, count(*) FILTER (WHERE cod_servicio IS NULL) AS null_count FROM noshow_features
UNION ALL SELECT 'cod_subactividad' AS column_name, count(*) FILTER (WHERE cod_subactividad IS NULL) AS null_count FROM noshow_features
UNION ALL SELECT 'dia_semana' AS column_name, count(*) FILTER (WHERE dia_semana IS NULL) AS null_count FROM noshow_features
UNION ALL SELECT 'mes' AS column_name, count(*) FILTER (WHERE mes IS NULL) AS null_count FROM noshow_features
UNION ALL SELECT 'es_fin_semana' AS column_name, count(*) FILTER (WHERE es_fin_semana IS NULL) AS null_count FROM noshow_features) p
