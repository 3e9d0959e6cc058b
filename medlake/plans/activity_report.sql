-- Consultations, waits, credited hours and emergencies by month: per facility, per network and in all.
WITH facts AS (
    SELECT periodo, cod_oricentro, cod_centro, 1 AS c, NULL AS d, 0.0 AS h, 0 AS e FROM {countable_visits}
    UNION ALL SELECT periodo, cod_oricentro, cod_centro, 0, diferimiento, 0, 0 FROM {appointment_waits}
    UNION ALL SELECT periodo, cod_oricentro, cod_centro, 0, NULL, coalesce(horas_efec_def, 0), 0 FROM {effective_hours}
    UNION ALL SELECT periodo, cod_oricentro, cod_centro, 0, NULL, 0, 1 FROM {emergency_attentions}
)
SELECT periodo, CASE grouping(cod_oricentro, cod_centro) WHEN 0 THEN 'centro' WHEN 1 THEN 'red' ELSE 'total' END,
       cod_oricentro, cod_centro, sum(c), avg(d), sum(h), sum(e)
FROM facts
GROUP BY GROUPING SETS ((periodo, cod_oricentro, cod_centro), (periodo, cod_oricentro), (periodo))
