"""Leading causes of care."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medlake import codes as C
from medlake.functions.codes import is_noshow_code
from medlake.plans.emergency import ATT_KEYS


def morbidity_profile(diagnoses: DataFrame, attentions: DataFrame, emergency_diagnoses: DataFrame) -> DataFrame:
    """Encounters per diagnosis category, ranked within each year and kind of care.

    Counted are primary diagnoses that name an illness; an encounter counts once per
    category.  A category is a code's first three characters.
    """
    att = attentions.where(F.col("ateemearehoscod").isin(C.AREA_EMERGENCY, C.AREA_INPATIENT)).select(
        *ATT_KEYS[:3], "ateemesecnum", "anio", F.when(F.col("ateemearehoscod") == C.AREA_EMERGENCY, "eme").otherwise("hos").alias("ambito")).distinct()
    lines = diagnoses.where("atenambdiagord = 1").select(
        "anio", F.lit("ce").alias("ambito"), "diagcod",
        F.struct(F.col("atenamboricenasicod").alias("o"), F.col("atenambcenasicod").alias("c"), F.col("atenambnum").alias("a")).alias("e"))
    lines = lines.unionByName(emergency_diagnoses.where("ateemediagord = '1'").join(att, [*ATT_KEYS[:3], "ateemesecnum"]).select(
        "anio", "ambito", "diagcod", F.struct(*[F.col(k).alias(n) for k, n in zip(ATT_KEYS, "oca")]).alias("e")))
    code = F.upper(F.trim("diagcod"))
    counted = (lines.withColumn("code", code).where((F.col("code") != "") & (F.col("code") != C.NO_CODE) & ~is_noshow_code("code"))
               .select("anio", "ambito", F.substring("code", 1, 3).alias("categoria"), "e").distinct()
               .groupBy("anio", "ambito", "categoria").agg(F.count("*").alias("encuentros")))
    group = Window.partitionBy("anio", "ambito")
    return counted.select("*", (F.col("encuentros") / F.sum("encuentros").over(group)).alias("proporcion"),
                          F.rank().over(group.orderBy(F.desc("encuentros"))).alias("puesto"))
