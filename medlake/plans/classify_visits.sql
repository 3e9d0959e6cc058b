-- Visit classification: every visit row with its same-month primary diagnosis,
-- standard codes, group size and class 0..6.
WITH primary_lines AS (
    SELECT atenamboricenasicod, atenambcenasicod, atenambnum, periodo,
           diagcod, atenambtipodiagcod
    FROM diagnoses
    WHERE atenambdiagord = 1
),
zonly AS (
    SELECT atenamboricenasicod, atenambcenasicod, atenambnum, periodo
    FROM diagnoses
    GROUP BY atenamboricenasicod, atenambcenasicod, atenambnum, periodo
    HAVING count(*) FILTER (WHERE atenambdiagord = 1
                              AND (diagcod LIKE 'Z75.%' OR diagcod LIKE 'Z53.%')) = 1
       AND max(atenambdiagord) > 1
),
joined AS (
    SELECT v.anio, v.periodo, v.cod_oricentro, v.cod_centro, v.acto_med, v.cod_servicio,
           v.cod_actividad, v.cod_subactividad, v.dni_medico, v.doc_paciente, v.fecha_atencion,
           v.anio_edad, v.sexo, v.cas_adscripcion,
           x.cod_especialidad, x.cod_subespecialidad, x.cod_agrupador, x.cod_variable,
           p.diagcod AS cod_diag, p.atenambtipodiagcod AS cod_tipo_diag,
           z.atenambnum IS NOT NULL AS zonly
    FROM visits v
    LEFT JOIN primary_lines p
      ON p.atenamboricenasicod = v.cod_oricentro AND p.atenambcenasicod = v.cod_centro
     AND p.atenambnum = v.acto_med AND p.periodo = v.periodo
    LEFT JOIN zonly z
      ON z.atenamboricenasicod = v.cod_oricentro AND z.atenambcenasicod = v.cod_centro
     AND z.atenambnum = v.acto_med AND z.periodo = v.periodo
    LEFT JOIN crosswalk x
      ON x.cod_actividad = v.cod_actividad AND x.cod_subactividad = v.cod_subactividad
     AND x.cod_servicio = v.cod_servicio
),
ranked AS (
    SELECT *,
           count(*) OVER grp AS total_en_particion,
           row_number() OVER (grp ORDER BY cod_diag NULLS LAST, cod_tipo_diag NULLS LAST,
                              cod_especialidad NULLS LAST, cod_subespecialidad NULLS LAST,
                              cod_agrupador NULLS LAST, cod_servicio NULLS LAST,
                              cod_actividad NULLS LAST, anio_edad NULLS LAST, sexo NULLS LAST,
                              cas_adscripcion NULLS LAST) AS rn
    FROM joined
    WINDOW grp AS (PARTITION BY cod_oricentro, cod_centro, cod_subactividad, dni_medico,
                   doc_paciente, acto_med, fecha_atencion, cod_variable)
)
SELECT anio, periodo, cod_oricentro, cod_centro, acto_med, cod_servicio, cod_actividad,
       cod_subactividad, dni_medico, doc_paciente, fecha_atencion, anio_edad, sexo,
       cas_adscripcion, cod_especialidad, cod_subespecialidad, cod_agrupador, cod_variable,
       cod_diag, cod_tipo_diag, total_en_particion,
       CAST(CASE
           WHEN cod_diag IS NULL OR cod_diag = '' THEN 0
           WHEN zonly THEN 6
           WHEN total_en_particion = 1 AND (cod_diag LIKE 'Z75.%' OR cod_diag LIKE 'Z53.%') THEN 1
           WHEN total_en_particion = 1 THEN 2
           WHEN rn = 1 AND (cod_diag LIKE 'Z75.%' OR cod_diag LIKE 'Z53.%') THEN 3
           WHEN rn = 1 THEN 4
           ELSE 5 END AS INTEGER) AS clasificacion
FROM ranked
