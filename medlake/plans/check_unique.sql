-- Natural keys held by two or more rows.
SELECT 'staff' AS table_name, tipdocidenpercod || '|' || perasisdocidennum AS key_value, count(*) AS n
FROM staff WHERE tipdocidenpercod IS NOT NULL AND perasisdocidennum IS NOT NULL
GROUP BY tipdocidenpercod, perasisdocidennum HAVING count(*) > 1
UNION ALL
SELECT 'crosswalk', cod_actividad || '|' || cod_subactividad || '|' || cod_servicio, count(*)
FROM crosswalk WHERE cod_actividad IS NOT NULL AND cod_subactividad IS NOT NULL AND cod_servicio IS NOT NULL
GROUP BY cod_actividad, cod_subactividad, cod_servicio HAVING count(*) > 1
UNION ALL
SELECT 'emergency_crosswalk', cod_centro || '|' || cod_topico || '|' || cod_emergencia, count(*)
FROM emergency_crosswalk WHERE cod_centro IS NOT NULL AND cod_topico IS NOT NULL AND cod_emergencia IS NOT NULL
GROUP BY cod_centro, cod_topico, cod_emergencia HAVING count(*) > 1
