-- Hours credited per physician consultation shift.
WITH ate AS (
    SELECT cod_oricentro, cod_centro, cod_area, cod_servicio, cod_actividad, cod_subactividad,
           cod_tipdoc_medico, cod_doc_medico, fecha_cita, horaini, horafin, count(*) AS ate
    FROM appointments
    WHERE cod_estado_cita = '4' AND cod_actividad = '91'
    GROUP BY ALL
),
s AS (
    SELECT s.*, ((((hour(properturhorfin) * 3600 + minute(properturhorfin) * 60 + second(properturhorfin))
                - (hour(properturhorini) * 3600 + minute(properturhorini) * 60 + second(properturhorini)))
                % 86400 + 86400) % 86400) / 3600.0 AS hras_prog
    FROM shifts s
    JOIN staff p ON p.tipdocidenpercod = s.tipdocidenpercod
                AND p.perasisdocidennum = s.perasisdocidennum AND p.grupocupcod = '01'
    WHERE s.oricenasicod IN ('1','2','3','4','5','6','7') AND s.arehoscod = '01' AND s.actcod = '91'
      AND s.estprogcitcod IN ('2', '4') AND s.actespcod <> '092'
),
j AS (
    SELECT s.*, x.cod_especialidad, x.cod_subespecialidad, x.cod_agrupador, x.cod_variable,
           coalesce(a.ate, 0) AS ate
    FROM s
    LEFT JOIN crosswalk x ON x.cod_actividad = s.actcod AND x.cod_subactividad = s.actespcod
                         AND x.cod_servicio = s.servhoscod
    LEFT JOIN ate a ON s.propertipoprogperscod = '1'
        AND a.cod_oricentro = s.oricenasicod AND a.cod_centro = s.cenasicod
        AND a.cod_area = s.arehoscod AND a.cod_servicio = s.servhoscod
        AND a.cod_actividad = s.actcod AND a.cod_subactividad = s.actespcod
        AND a.cod_tipdoc_medico = s.tipdocidenpercod AND a.cod_doc_medico = s.perasisdocidennum
        AND a.fecha_cita = s.properfec AND a.horaini = s.properturhorini AND a.horafin = s.properturhorfin
),
c AS (
    SELECT j.*,
           CAST(CASE WHEN estprogcitcod = '4' AND ate BETWEEN 1 AND 4 THEN 1
                     WHEN estprogcitcod = '4' AND ate <= 5 * hras_prog THEN floor(ate / 5)
                     ELSE floor(hras_prog) END AS INTEGER) AS horas_efec
    FROM j
)
SELECT anio, periodo, oricenasicod AS cod_oricentro, cenasicod AS cod_centro, arehoscod AS cod_area,
       actcod AS cod_actividad, actespcod AS cod_subactividad, servhoscod AS cod_servicio,
       cod_especialidad, cod_subespecialidad, cod_agrupador, cod_variable,
       properprohortot AS total_horas, perasisdocidennum AS dni_medico,
       motsusprogcod AS cod_mot_suspension, CAST(ate AS INTEGER) AS ate, properfec AS fecha_prog,
       hras_prog, estprogcitcod AS estado_progcita, horas_efec,
       CAST(CASE WHEN horas_efec > properprohortot THEN properprohortot ELSE horas_efec END
            AS DECIMAL(10, 2)) AS horas_efec_def
FROM c
