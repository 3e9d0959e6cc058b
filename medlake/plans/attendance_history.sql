-- Every appointment with the attendance of the same patient's other encounters before the day of its booking.
WITH numbered AS (SELECT *, row_number() OVER () AS id FROM appointments),
history AS (
    SELECT DISTINCT doc_paciente AS doc, cod_oricentro AS o, cod_centro AS c, acto_med AS a, fecha_cita AS dia, cod_estado_cita AS estado
    FROM appointments WHERE doc_paciente <> ''
),
past AS (
    SELECT id, count(*) AS n, count(*) FILTER (estado = '4') AS came, max(dia) AS last,
           max_by(coalesce(estado = '4', false), (dia, coalesce(estado = '4', false))) AS last_came
    FROM numbered JOIN history ON doc = doc_paciente AND (o, c, a) <> (cod_oricentro, cod_centro, acto_med)
     AND dia < fecha_creacion::DATE
    GROUP BY id
)
SELECT cod_oricentro, cod_centro, acto_med, doc_paciente, fecha_creacion, fecha_cita, cod_estado_cita,
       coalesce(n, 0), coalesce(came, 0), came / n, last, last_came
FROM numbered LEFT JOIN past USING (id)
