-- Specialty pairs numbered in natural-key order, NULLs last.
SELECT CAST(row_number() OVER (ORDER BY cod_especialidad NULLS LAST, especialidad NULLS LAST) AS INTEGER) AS id,
       cod_especialidad, especialidad
FROM (SELECT DISTINCT cod_especialidad, especialidad FROM crosswalk)
