-- The fifteen most frequent sub-activities.
SELECT CAST(row_number() OVER (ORDER BY n DESC, cod_subactividad) AS INTEGER) AS rank, cod_subactividad, n
FROM (SELECT cod_subactividad, count(*) AS n FROM noshow_features
      WHERE cod_subactividad IS NOT NULL GROUP BY cod_subactividad)
ORDER BY n DESC, cod_subactividad LIMIT 15
