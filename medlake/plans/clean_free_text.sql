-- Specialty labels cut to 4000 characters, trimmed, without line breaks; empty is NULL.
SELECT cod_especialidad,
       NULLIF(replace(replace(trim(substr(especialidad, 1, 4000), ' '), chr(10), ''), chr(13), ''), '') AS especialidad_clean
FROM crosswalk
