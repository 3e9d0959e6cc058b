-- Appointment fact: days waited, wait band, age band and date-quality flag, with standard codes.
WITH a AS (
    SELECT a.*, CAST(fecha_creacion AS DATE) AS cre,
           fecha_solicitud = DATE '0001-01-01' AS sentinel
    FROM appointments a
),
w AS (
    SELECT a.*,
           CASE WHEN sentinel OR fecha_solicitud < cre THEN cre ELSE fecha_solicitud END AS start_day
    FROM a
)
SELECT w.anio, w.periodo, w.cod_oricentro, w.cod_centro, w.acto_med, w.cod_area, w.cod_servicio,
       w.cod_actividad, w.cod_subactividad, w.cod_tipo_paciente AS cod_paciente,
       x.cod_especialidad, x.cod_subespecialidad, x.cod_agrupador, x.cod_variable,
       w.cod_estado_cita AS cod_estado, w.cod_tipo_cita, w.doc_paciente, w.sexo,
       w.fecha_solicitud, w.fecha_creacion, w.fecha_cita,
       CAST(w.fecha_cita - w.start_day AS INTEGER) AS diferimiento,
       CASE WHEN w.fecha_cita - w.start_day IS NULL THEN '0'
            WHEN w.fecha_cita - w.start_day < 7 THEN '1'
            WHEN w.fecha_cita - w.start_day <= 10 THEN '2'
            WHEN w.fecha_cita - w.start_day <= 30 THEN '3'
            WHEN w.fecha_cita - w.start_day <= 60 THEN '4'
            WHEN w.fecha_cita - w.start_day <= 90 THEN '5'
            WHEN w.fecha_cita - w.start_day <= 120 THEN '6'
            WHEN w.fecha_cita - w.start_day <= 150 THEN '7'
            ELSE '8' END AS dif_clasificado,
       w.anio_edad,
       CASE WHEN w.anio_edad IS NULL THEN '0'
            WHEN w.anio_edad <= 10 THEN '1'
            WHEN w.anio_edad > 90 THEN '10'
            ELSE CAST(CAST(ceil(w.anio_edad / 10.0) AS INTEGER) AS VARCHAR) END AS edad_clasificado,
       CASE WHEN w.sentinel THEN '2'
            WHEN w.fecha_solicitud < w.cre THEN '3'
            WHEN w.fecha_cita < w.fecha_solicitud AND w.fecha_cita < w.cre THEN '4'
            WHEN w.fecha_cita < w.fecha_solicitud AND w.fecha_cita > w.cre THEN '5'
            WHEN w.fecha_cita = w.fecha_solicitud THEN '6'
            ELSE '1' END AS flag_calidad,
       1 AS num_citas
FROM w
LEFT JOIN crosswalk x
  ON x.cod_actividad = w.cod_actividad AND x.cod_subactividad = w.cod_subactividad
 AND x.cod_servicio = w.cod_servicio
