-- Sex and patient-type labels.
SELECT cod_oricentro, acto_med,
       CASE sexo WHEN '1' THEN 'M' WHEN '0' THEN 'F' END AS sexo_desc,
       CASE cod_tipo_paciente WHEN '1' THEN 'N' WHEN '2' THEN 'C' WHEN '3' THEN 'R' END AS tipo_paciente_desc
FROM appointments
