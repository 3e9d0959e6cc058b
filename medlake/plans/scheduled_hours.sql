-- Programmed physician consultation shifts with standard codes.
SELECT s.anio, s.periodo, s.oricenasicod AS cod_oricentro, s.cenasicod AS cod_centro,
       s.arehoscod AS cod_area, s.servhoscod AS cod_servicio, s.actcod AS cod_actividad,
       s.actespcod AS cod_subactividad, s.tipdocidenpercod AS cod_tipdoc_medico,
       s.perasisdocidennum AS dni_medico, s.properfec AS fecha_prog,
       s.properturhorini AS hora_inicio, s.properturhorfin AS hora_fin,
       s.propertipoprogperscod AS cod_tipo_programacion, s.properprohortot AS total_horas,
       s.estprogcitcod AS estado_progcita, s.motsusprogcod AS cod_mot_suspension,
       x.cod_especialidad, x.cod_subespecialidad, x.cod_agrupador, x.cod_variable
FROM shifts s
JOIN staff p ON p.tipdocidenpercod = s.tipdocidenpercod AND p.perasisdocidennum = s.perasisdocidennum
            AND p.grupocupcod = '01'
LEFT JOIN crosswalk x ON x.cod_actividad = s.actcod AND x.cod_subactividad = s.actespcod
                     AND x.cod_servicio = s.servhoscod
WHERE s.oricenasicod IN ('1','2','3','4','5','6','7') AND s.arehoscod = '01' AND s.actcod = '91'
  AND s.estprogcitcod IN ('2', '4')
