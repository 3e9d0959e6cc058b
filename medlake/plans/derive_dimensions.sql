-- Distinct (dimension, code, label) of the crosswalk's four standard codes.
SELECT DISTINCT * FROM (
    SELECT 'especialidad' AS dimension, cod_especialidad AS code, especialidad AS label FROM crosswalk
    UNION ALL SELECT 'subespecialidad', cod_subespecialidad, subespecialidad FROM crosswalk
    UNION ALL SELECT 'agrupador', cod_agrupador, agrupador FROM crosswalk
    UNION ALL SELECT 'variable', cod_variable, variable FROM crosswalk
)
