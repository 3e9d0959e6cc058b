-- Contacts of each patient joined while at most 30 days lie between them.
WITH contacts AS (
    SELECT doc_paciente AS doc, fecha_atencion AS dia, cod_oricentro || '/' || cod_centro AS centro,
           CASE WHEN cod_actividad IN ('B1', '92', '93') THEN 'nm' WHEN cod_actividad = '96' THEN 'od' ELSE 'ce' END AS ambito
    FROM visits
    UNION ALL
    SELECT doc_paciente, try_strptime(ateemefec, '%d-%m-%Y')::DATE, ateemeoricenasicod || '/' || ateemecenasicod, 'eme' FROM attentions
),
marked AS (
    SELECT *, coalesce(dia - lag(dia) OVER (PARTITION BY doc ORDER BY dia) > 30, true) AS starts
    FROM contacts WHERE doc <> '' AND dia IS NOT NULL
),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY doc ORDER BY dia ROWS UNBOUNDED PRECEDING) AS episodio FROM marked)
SELECT doc, episodio, min(dia), max(dia), count(DISTINCT dia), count(DISTINCT centro), string_agg(DISTINCT ambito, ',' ORDER BY ambito)
FROM numbered GROUP BY doc, episodio
