"""Running count of emergency attentions per day and care unit.

The stream's counts are kept by Spark until the watermark passes their day; from then on
the day no longer changes and later records of it are left out.  Every batch writes the
counts it changed into a folder of its own number, so a batch that is repeated after a
stop replaces what it wrote before.  A day's newest batch holds its count.

A mistyped date far in the future would move the watermark past every real day.  Dates
that lie ahead of the clock, or before 1970, where Spark's watermark starts, therefore
count beside it: they neither move it nor are ever too late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from medlake import codes as C
from medlake.functions.dates import parse_dmy

DAY_KEYS = ["cod_oricentro", "cod_centro", "fecha", "cod_topico"]
_SCHEMA = "cod_oricentro string, cod_centro string, fecha date, cod_topico string, atenciones long, al_margen boolean, lote long"


def daily_attention_counts(attentions: DataFrame, movements: DataFrame, allowed_delay: str = "36500 days") -> DataFrame:
    """Attentions per facility, day and care unit, from a stream of attentions.

    The unit is that of the attention's movement; an attention whose movement names
    several units counts in each, and one without a unit under NULL.  Days close once
    ``allowed_delay`` has passed after them; the default leaves room for loads of whole histories.
    """
    units = movements.where("admemdtopemecod is not null").select(
        F.col("admemeoricenasicod").alias("ori"), F.col("admemecenasicod").alias("cen"),
        F.col("admemeactmednum").alias("num"), F.col("admemdsecnum").alias("sec"),
        F.col("admemdtopemecod").alias("cod_topico")).distinct()
    dated = (attentions.where(F.col("ateemearehoscod") == C.AREA_EMERGENCY)
             .withColumn("fecha", parse_dmy("ateemefec")).where("fecha is not null"))
    on_time = (F.col("fecha") > F.lit("1970-01-01").cast("date")) & (F.col("fecha") <= F.current_date())
    dated = dated.withColumn("dia", F.when(on_time, F.col("fecha").cast("timestamp"))).withWatermark("dia", allowed_delay)
    match = ((F.col("ateemeoricenasicod") == F.col("ori")) & (F.col("ateemecenasicod") == F.col("cen")) &
             (F.col("ateemeactmednum") == F.col("num")) & (F.col("ateememovsecnum") == F.col("sec")))
    return (dated.join(units, match, "left")
            .groupBy(F.col("ateemeoricenasicod").alias("cod_oricentro"), F.col("ateemecenasicod").alias("cod_centro"),
                     "dia", "fecha", "cod_topico")
            .agg(F.count(F.lit(1)).alias("atenciones")))


def write_attention_days(counts: DataFrame, target: str, checkpoint: str, available_now: bool = True,
                         interval: str = "5 minutes") -> StreamingQuery:
    """Start writing the changed counts of each batch; read them with :func:`read_attention_days`."""
    def write(batch: DataFrame, number: int) -> None:
        (batch.select("cod_oricentro", "cod_centro", "fecha", "cod_topico", "atenciones", F.col("dia").isNull().alias("al_margen"))
         .write.mode("overwrite").parquet(f"{target}/lote={number}"))

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def read_attention_days(spark: SparkSession, target: str) -> DataFrame:
    """The present count of every day, open days included."""
    return (spark.read.schema(_SCHEMA).parquet(target).groupBy(*DAY_KEYS, "al_margen")
            .agg(F.max_by("atenciones", "lote").alias("atenciones")).groupBy(*DAY_KEYS).agg(F.sum("atenciones").alias("atenciones")))
