-- Rows written per exported table under the run stamp.
SELECT 'data_ce' AS table_name, '20260105_100000' AS stamp, count(*) AS rows FROM visits
UNION ALL
SELECT 'data_eme', '20260105_100000', count(*) FROM admissions
