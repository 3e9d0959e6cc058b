-- Life stage from the stored age.
SELECT cod_oricentro, acto_med, anio_edad,
       CASE WHEN anio_edad BETWEEN 0 AND 11 THEN 'Niño'
            WHEN anio_edad BETWEEN 12 AND 17 THEN 'Adolescente'
            WHEN anio_edad BETWEEN 18 AND 29 THEN 'Joven'
            WHEN anio_edad BETWEEN 30 AND 59 THEN 'Adulto'
            WHEN anio_edad BETWEEN 60 AND 200 THEN 'Adulto mayor' END AS grupo_etario
FROM appointments
