-- Admissions with at least one coded diagnosis line.
SELECT admemeoricenasicod, admemecenasicod, admemeactmednum, admemearehoscod, admemeemecod,
       admemetopemecod, anio, periodo
FROM admissions a
WHERE EXISTS (SELECT 1 FROM emergency_diagnoses d
              WHERE d.ateemeoricenasicod = a.admemeoricenasicod
                AND d.ateemecenasicod = a.admemecenasicod
                AND d.ateemeactmednum = a.admemeactmednum
                AND d.diagcod IS NOT NULL)
