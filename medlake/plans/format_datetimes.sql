-- Report texts of appointment dates and times.
SELECT cod_oricentro, acto_med,
       strftime(fecha_cita, '%d/%m/%Y') AS fecha_cita_txt,
       strftime(horaini, '%H:%M') AS hora_inicio_txt,
       strftime(horafin, '%H:%M') AS hora_fin_txt,
       CAST(fecha_creacion AS DATE) AS creacion_dia
FROM appointments
