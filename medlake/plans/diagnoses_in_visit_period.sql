-- Diagnosis lines of visits, taking the visit's year and month.
SELECT d.atenamboricenasicod, d.atenambcenasicod, d.atenambnum, d.diagcod, d.atenambdiagord,
       d.atenambtipodiagcod, v.anio, v.periodo
FROM diagnoses d
JOIN visits v
  ON v.cod_oricentro = d.atenamboricenasicod AND v.cod_centro = d.atenambcenasicod
 AND v.acto_med = d.atenambnum
