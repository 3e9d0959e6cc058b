"""Fixed code dimensions of the warehouse, built from the code tables in :mod:`medlake.codes`.

These are small literal tables (tens of rows; the life-stage table has one
row per age from 0 to 200) that reports join to for labels.  Writing them
with :func:`medlake.sources.sinks.refresh_catalogues` replaces each whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake import codes as C
from medlake.functions.codes import life_stage


def life_stage_dimension(spark: SparkSession, oldest: int = 200) -> DataFrame:
    """One row per age from 0 to ``oldest`` with its life stage; ages are text, as stored."""
    ages = spark.range(oldest + 1).select(F.col("id").cast("int").alias("age"))
    return ages.select(F.col("age").cast("string").alias("edad"),
                       life_stage("age").alias("grupo_etario"))


def seed_dimensions(spark: SparkSession) -> dict[str, DataFrame]:
    """The fixed dimensions by table name."""
    return {
        "dim_clasificacion": spark.createDataFrame(
            sorted(C.VISIT_CLASSES.items()), "clasificacion int, des_clasificacion string"),
        "dim_variable": spark.createDataFrame(
            sorted(C.VARIABLES.items()), "cod_variable string, variable string"),
        "dim_estandar": spark.createDataFrame(
            sorted(C.STANDARD_UNITS.items()), "id_estandar string, des_estandar string"),
        "dim_prioridad": spark.createDataFrame(
            list(C.PRIORITIES), "cod_prioridad string, des_prioridad1 string, "
                                "des_prioridad2 string, prioridad_descor string"),
        "dim_asegurado": spark.createDataFrame(
            sorted(C.INSURED_LABELS.items()), "cod_tipo_asegurado string, des_tipo_asegurado string"),
        "dim_estancia": spark.createDataFrame(
            sorted(C.STAY_RANGES.items()), "id_estancia string, des_estancia string"),
        "dim_grupo_etario": life_stage_dimension(spark),
    }
