"""Emergency indicators per facility: monthly mortality and daily occupancy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medlake import codes as C
from medlake.functions.dates import elapsed_seconds, parse_dmy_hms

_DAY = 86_400


def _stays(admissions: DataFrame) -> DataFrame:
    """Active emergency admissions with their moments of admission and discharge."""
    return admissions.where((F.col("admemearehoscod") == C.AREA_EMERGENCY) & (F.col("actmedestregcod") == C.ACTIVE)).select(
        F.col("admemeoricenasicod").alias("cod_oricentro"), F.col("admemecenasicod").alias("cod_centro"),
        F.col("admemeactmednum").alias("acto_med"), "periodo", parse_dmy_hms("admemeadmfec", "admemeadmhor").alias("ingreso"),
        parse_dmy_hms("admemealtadmfec", "admemealtadmhor").alias("alta"))


def emergency_mortality(admissions: DataFrame, deaths: DataFrame) -> DataFrame:
    """Admissions, deaths and deaths within a day of admission, by facility and month of admission.

    ``deaths`` names the encounter (``cod_oricentro``, ``cod_centro``, ``acto_med``) and
    the moment ``fallecio``, which may be missing; several records of a death count once.
    """
    key = ["cod_oricentro", "cod_centro", "acto_med"]
    died = deaths.groupBy(*key).agg(F.min("fallecio").alias("fallecio"), F.lit(1).alias("muerto"))
    within_a_day = elapsed_seconds("ingreso", "fallecio") < _DAY
    return (_stays(admissions).join(died, key, "left").groupBy("cod_oricentro", "cod_centro", "periodo")
            .agg(F.count("*").alias("ingresos"), F.count("muerto").alias("fallecidos"), F.count_if(within_a_day).alias("fallecidos_24h"))
            .withColumn("tasa", F.col("fallecidos") / F.col("ingresos")))


def emergency_occupancy(admissions: DataFrame, longest_days: int = 365) -> DataFrame:
    """Patients present, the highest number at one moment and the mean, by facility and day.

    A patient is present from admission until just before discharge.  Stays without two
    real moments, that end before they begin or last over ``longest_days`` are left out.
    Each stay is cut at midnight, so a busy facility is spread over its days.
    """
    stays = _stays(admissions).where((F.col("alta") > F.col("ingreso")) & (elapsed_seconds("ingreso", "alta") <= longest_days * _DAY))
    last_day = F.to_date(F.col("alta") - F.expr("INTERVAL 1 SECOND"))
    midnight, key = F.col("fecha").cast("timestamp_ntz"), ["cod_oricentro", "cod_centro", "fecha"]
    next_midnight = midnight + F.expr("INTERVAL 1 DAY")
    parts = (stays.select("*", F.explode(F.sequence(F.to_date("ingreso"), last_day)).alias("fecha"))
             .select(*key, F.greatest("ingreso", midnight).alias("desde"), F.least("alta", next_midnight).alias("hasta")))
    moves = parts.select(*key, F.explode(F.array(
        F.struct(F.col("desde").alias("hora"), F.lit(1).alias("cambio"), elapsed_seconds("desde", "hasta").alias("segundos")),
        F.struct(F.col("hasta").alias("hora"), F.lit(-1).alias("cambio"), F.lit(0).cast("long").alias("segundos")))).alias("m"))
    moments = moves.groupBy(*key, "m.hora").agg(F.sum("m.cambio").alias("cambio"), F.count_if(F.col("m.cambio") > 0).alias("llegan"),
                                                F.sum("m.segundos").alias("segundos"))
    so_far = Window.partitionBy(*key).orderBy("hora").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    present = moments.withColumn("presentes", F.sum("cambio").over(so_far))
    return (present.groupBy(*key).agg(
        F.sum("llegan").alias("pacientes"), F.max("presentes").alias("maximo"),
        F.min_by("hora", F.struct(-F.col("presentes"), F.col("hora"))).alias("hora_maximo"),
        (F.sum("segundos") / _DAY).alias("ocupacion_media")))
