"""Emergency patients who come back soon after a discharge."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medlake import codes as C
from medlake.functions.dates import elapsed_seconds, parse_dmy_hms, period_of
from medlake.operators.joins import pair_keys
from medlake.plans.emergency import ADM_KEYS, ATT_KEYS, sequence_number


def emergency_returns(admissions: DataFrame, attentions: DataFrame, hours: int = 72) -> DataFrame:
    """Emergency admissions that began at most ``hours`` after the same patient's earlier discharge.

    The latest such discharge is returned beside the admission, whatever the facility.
    The patient is the one of the first attention; admissions without a readable start
    or a patient are left out, and so are discharges before their own admission.

    Time is cut into slots of ``hours``: a discharge is looked for in its own slot and
    the next, so a document that stands for very many patients is still spread by time.
    """
    order, doc = sequence_number("ateemesecnum"), F.col("doc_paciente")
    keys = ATT_KEYS[:3]
    first = (attentions.where(order.isNotNull()).groupBy(*keys)
             .agg(F.min(F.struct(order.alias("at"), doc.isNull().alias("none"), doc.alias("doc"))).alias("__f"))
             .select(*[F.col(k).alias(f"__{k}") for k in keys], F.col("__f.doc").alias("doc")))
    active = admissions.where((F.col("admemearehoscod") == C.AREA_EMERGENCY) & (F.col("actmedestregcod") == C.ACTIVE))
    stays = active.join(first, pair_keys(active, first, [(a, f"__{k}") for a, k in zip(ADM_KEYS, keys)])).select(
        "doc", F.struct(F.col("admemeactmednum").alias("num"), F.col("admemeoricenasicod").alias("ori"),
                        F.col("admemecenasicod").alias("cen")).alias("stay"),
        parse_dmy_hms("admemeadmfec", "admemeadmhor").alias("began"),
        parse_dmy_hms("admemealtadmfec", "admemealtadmhor").alias("left")).where("doc is not null and began is not null")

    def slot(at: str) -> F.Column:
        return F.floor(elapsed_seconds(F.lit("2000-01-01").cast("timestamp_ntz"), at) / (hours * 3600))

    # One stream of discharges and admissions: equal moments put the discharge first.
    left = F.struct(F.col("left").alias("at"), "stay")
    discharges = stays.where("left >= began").select(
        "doc", F.explode(F.array(slot("left"), slot("left") + 1)).alias("slot"), F.col("left").alias("at"),
        F.lit(0).alias("kind"), "stay", left.alias("discharge"))
    arrivals = stays.select("doc", slot("began").alias("slot"), F.col("began").alias("at"), F.lit(1).alias("kind"),
                            "stay", F.lit(None).cast(discharges.schema["discharge"].dataType).alias("discharge"))
    before = Window.partitionBy("doc", "slot").orderBy("at", "kind", "stay").rowsBetween(Window.unboundedPreceding, -1)
    seen = discharges.unionByName(arrivals).withColumn("last", F.last("discharge", True).over(before))
    # A stay that ends as it begins would find itself; the discharge before it counts then.
    seen = seen.withColumn("second", F.last(F.when(F.col("kind") == 0, F.struct("last")), True).over(before))
    earlier = F.when(F.col("last.stay") == F.col("stay"), F.col("second.last")).otherwise(F.col("last"))
    found = seen.where("kind = 1").withColumn("earlier", earlier)
    seconds = elapsed_seconds("earlier.at", "at")
    return found.where(seconds <= hours * 3600).select(
        F.col("stay.ori").alias("cod_oricentro"), F.col("stay.cen").alias("cod_centro"),
        F.col("stay.num").alias("acto_med"), period_of(F.col("at"))[1].alias("periodo"),
        F.col("doc").alias("doc_paciente"), F.col("at").alias("admision"),
        F.col("earlier.stay.ori").alias("cod_oricentro_previo"), F.col("earlier.stay.cen").alias("cod_centro_previo"),
        F.col("earlier.stay.num").alias("acto_med_previo"), F.col("earlier.at").alias("alta_previo"),
        (seconds / 3600.0).alias("horas"))
