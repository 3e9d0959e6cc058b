-- Crosswalk text without NUL and replacement characters.
SELECT replace(replace(cod_actividad, chr(0), ''), chr(65533), '') AS cod_actividad,
       replace(replace(cod_subactividad, chr(0), ''), chr(65533), '') AS cod_subactividad,
       replace(replace(cod_servicio, chr(0), ''), chr(65533), '') AS cod_servicio,
       replace(replace(cod_especialidad, chr(0), ''), chr(65533), '') AS cod_especialidad,
       replace(replace(especialidad, chr(0), ''), chr(65533), '') AS especialidad,
       replace(replace(cod_subespecialidad, chr(0), ''), chr(65533), '') AS cod_subespecialidad,
       replace(replace(subespecialidad, chr(0), ''), chr(65533), '') AS subespecialidad,
       replace(replace(cod_agrupador, chr(0), ''), chr(65533), '') AS cod_agrupador,
       replace(replace(agrupador, chr(0), ''), chr(65533), '') AS agrupador,
       replace(replace(cod_variable, chr(0), ''), chr(65533), '') AS cod_variable,
       replace(replace(variable, chr(0), ''), chr(65533), '') AS variable
FROM crosswalk
