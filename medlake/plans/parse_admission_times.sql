-- Admission and discharge moments parsed from dd-MM-yyyy and HH:mm:ss texts.
SELECT admemeoricenasicod, admemecenasicod, admemeactmednum,
       try_strptime(admemeadmfec || ' ' || admemeadmhor, '%d-%m-%Y %H:%M:%S') AS admitted_at,
       try_strptime(admemealtadmfec || ' ' || admemealtadmhor, '%d-%m-%Y %H:%M:%S') AS discharged_at,
       CAST(try_strptime(admemealtadmfec, '%d-%m-%Y') AS DATE) AS discharged_day
FROM admissions
