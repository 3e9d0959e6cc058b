-- Clean rows per label and their share.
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
SELECT desercion, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM clean GROUP BY desercion
