-- Care-unit combinations used in 2024 or 2025.
SELECT DISTINCT admemecenasicod, admemetopemecod, admemeemecod
FROM admissions
WHERE anio IN ('2024', '2025')
