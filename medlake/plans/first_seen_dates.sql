-- First date per year, patient and source, and over all sources.
WITH c AS (
    SELECT 'visit' AS source, doc_paciente, fecha_atencion AS d FROM visits
    UNION ALL
    SELECT 'appointment', doc_paciente, fecha_cita FROM appointments WHERE cod_estado_cita = '4'
    UNION ALL
    SELECT 'emergency', doc_paciente, CAST(try_strptime(ateemefec, '%d-%m-%Y') AS DATE) FROM attentions
),
k AS (SELECT * FROM c WHERE doc_paciente IS NOT NULL AND doc_paciente <> '' AND d IS NOT NULL)
SELECT strftime(d, '%Y') AS anio, doc_paciente, source, min(d) AS first_date FROM k GROUP BY ALL
UNION ALL
SELECT strftime(d, '%Y'), doc_paciente, 'all', min(d) FROM k GROUP BY 1, 2
