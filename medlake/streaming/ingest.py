"""Continuous ingestion of source extracts into period-partitioned tables.

Extract files dropped into a landing folder are picked up by a Structured
Streaming file source and appended to a Parquet table partitioned by
``anio`` and ``periodo``, each row routed to the month of its own date.
The file sink records every committed batch in the table's metadata log
and the checkpoint records which files were read, so a restarted query
neither loses nor repeats a file.  Read the table through Spark, which
honours that log.

Daily counts with a watermark close each day once records later than the
allowed delay can no longer arrive, and only then emit it: the state kept
per open day is one row per key, whatever the volume of the stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from medlake.functions.dates import period_of
from medlake.sources.tables import PERIOD_COLUMNS


def read_extracts(spark: SparkSession, landing: str, schema: StructType,
                  max_files_per_trigger: int = 100) -> DataFrame:
    """A stream of the Parquet extract files arriving in ``landing``."""
    return (spark.readStream.schema(schema)
                 .option("maxFilesPerTrigger", max_files_per_trigger)
                 .parquet(landing))


def by_period(rows: DataFrame, date_col: str) -> DataFrame:
    """Rows with ``anio`` and ``periodo`` taken from ``date_col``; rows without a date are kept apart."""
    anio, periodo = period_of(F.col(date_col))
    data = [c for c in rows.columns if c not in PERIOD_COLUMNS]
    return rows.select(*data, F.coalesce(anio, F.lit("sin_fecha")).alias("anio"),
                       F.coalesce(periodo, F.lit("sin_fecha")).alias("periodo"))


def ingest_extracts(spark: SparkSession, landing: str, schema: StructType, target: str,
                    checkpoint: str, date_col: str, max_files_per_trigger: int = 100,
                    available_now: bool = True, interval: str = "5 minutes") -> StreamingQuery:
    """Start appending every extract in ``landing`` to the month partitions of ``target``.

    With ``available_now`` the query reads what has arrived, in batches of
    at most ``max_files_per_trigger`` files, and stops; otherwise it runs
    every ``interval``.  Rows are never dropped or merged: a repeated row in
    an extract is a repeated row in the table.
    """
    rows = by_period(read_extracts(spark, landing, schema, max_files_per_trigger), date_col)
    writer = (rows.writeStream.format("parquet")
                  .option("path", target)
                  .option("checkpointLocation", checkpoint)
                  .partitionBy(*PERIOD_COLUMNS)
                  .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=interval)
    return writer.start()


def daily_counts(rows: DataFrame, time_col: str, keys: Sequence[str],
                 allowed_delay: str = "2 days") -> DataFrame:
    """Rows per calendar day and key, final once ``allowed_delay`` has passed the day.

    Records later than the delay behind the newest time seen are not
    counted; the watermark bounds the state to the days still open.
    """
    return (rows.withWatermark(time_col, allowed_delay)
                .groupBy(F.window(time_col, "1 day").alias("dia"), *keys)
                .agg(F.count(F.lit(1)).alias("registros"))
                .select(F.to_date(F.col("dia.start")).alias("fecha"), *keys, "registros"))


def write_daily_counts(counts: DataFrame, target: str, checkpoint: str,
                       available_now: bool = True, interval: str = "5 minutes") -> StreamingQuery:
    """Append each closed day of :func:`daily_counts` to a Parquet table."""
    writer = (counts.writeStream.format("parquet")
                    .option("path", target)
                    .option("checkpointLocation", checkpoint)
                    .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=interval)
    return writer.start()
