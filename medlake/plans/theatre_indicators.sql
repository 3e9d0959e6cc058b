-- Operating-theatre requests per facility and scheduled month.
SELECT solopeoricenasicod, solopecenasicod, strftime(solopeprofec, '%Y%m') AS periodo,
       count(*) AS programadas,
       count(*) FILTER (WHERE len(list_filter(reports, lambda r: r IS NOT NULL)) > 0) AS operadas,
       count(*) FILTER (WHERE estsopcod = '3') AS suspendidas,
       count(*) FILTER (WHERE estsopcod = '3') / count(*) AS tasa_suspension,
       avg(list_min(list_transform(reports, lambda r: r.infopefec)) - solopefec) AS espera_media
FROM surgery_requests WHERE solopeprofec IS NOT NULL
GROUP BY ALL
