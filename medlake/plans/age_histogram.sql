-- Thirty equal-width age bins between the smallest and largest clean age.
WITH clean AS (
SELECT desercion, cod_actividad, CAST(trim(anio_edad) AS INTEGER) AS anio_edad, sexo, cod_servicio,
       cod_subactividad, dia_semana, mes, es_fin_semana
FROM noshow_features
WHERE desercion IS NOT NULL AND cod_actividad IS NOT NULL AND anio_edad IS NOT NULL AND sexo IS NOT NULL
  AND cod_servicio IS NOT NULL AND cod_subactividad IS NOT NULL AND dia_semana IS NOT NULL
  AND mes IS NOT NULL AND es_fin_semana IS NOT NULL
  AND regexp_full_match(trim(anio_edad), '[0-9]+')
  AND CAST(trim(anio_edad) AS DECIMAL(38,0)) > 0 AND CAST(trim(anio_edad) AS DECIMAL(38,0)) < 110
),
b AS (SELECT min(anio_edad) AS lo, max(anio_edad) AS hi, (max(anio_edad) - min(anio_edad)) / 30.0 AS w FROM clean),
binned AS (
    SELECT CASE WHEN b.w = 0 THEN 1 ELSE least(CAST(floor((c.anio_edad - b.lo) / b.w) AS INTEGER) + 1, 30) END AS bin
    FROM clean c, b
)
SELECT g.bin, b.lo + (g.bin - 1) * b.w AS lower, b.lo + g.bin * b.w AS upper,
       (SELECT count(*) FROM binned WHERE binned.bin = g.bin) AS n
FROM (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 31)) g, b
