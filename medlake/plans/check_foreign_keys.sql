-- Fact key values that refer to no dimension row.
SELECT 'shifts_staff' AS relation, s.tipdocidenpercod || '|' || s.perasisdocidennum AS key_value, count(*) AS n
FROM shifts s
WHERE s.tipdocidenpercod IS NOT NULL AND s.perasisdocidennum IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM staff p WHERE p.tipdocidenpercod = s.tipdocidenpercod
                                         AND p.perasisdocidennum = s.perasisdocidennum)
GROUP BY s.tipdocidenpercod, s.perasisdocidennum
UNION ALL
SELECT 'visits_crosswalk', v.cod_actividad || '|' || v.cod_subactividad || '|' || v.cod_servicio, count(*)
FROM visits v
WHERE v.cod_actividad IS NOT NULL AND v.cod_subactividad IS NOT NULL AND v.cod_servicio IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM crosswalk x WHERE x.cod_actividad = v.cod_actividad
                  AND x.cod_subactividad = v.cod_subactividad AND x.cod_servicio = v.cod_servicio)
GROUP BY v.cod_actividad, v.cod_subactividad, v.cod_servicio
UNION ALL
SELECT 'diagnoses_visits', d.atenamboricenasicod || '|' || d.atenambcenasicod || '|' ||
       CAST(d.atenambnum AS VARCHAR) || '|' || d.periodo, count(*)
FROM diagnoses d
WHERE d.atenamboricenasicod IS NOT NULL AND d.atenambcenasicod IS NOT NULL AND d.atenambnum IS NOT NULL
  AND d.periodo IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM visits v WHERE v.cod_oricentro = d.atenamboricenasicod
                  AND v.cod_centro = d.atenambcenasicod AND v.acto_med = d.atenambnum
                  AND v.periodo = d.periodo)
GROUP BY d.atenamboricenasicod, d.atenambcenasicod, d.atenambnum, d.periodo
