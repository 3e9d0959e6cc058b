-- Visits and emergency attentions stacked as patient contacts.
SELECT 'ce' AS source, cod_centro, doc_paciente, fecha_atencion AS contact_date FROM visits
UNION ALL
SELECT 'eme', ateemecenasicod, doc_paciente, CAST(try_strptime(ateemefec, '%d-%m-%Y') AS DATE) FROM attentions
