"""Load log: rows per period and run time of each warehouse refresh.

The log is an append-only Parquet table.  Counting the rows written reads
back only the target partitions of the run's periods; for Parquet a count
needs no column data, only the file footers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from medlake.sources.tables import read_partitioned

LOG_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("periodo", StringType()),
    StructField("rows", LongType()),
    StructField("run_ts", TimestampNTZType()),
])


def log_load(spark: SparkSession, log_path: str, table_name: str, target_path: str,
             target_schema: StructType, periods: list[str], run_ts: dt.datetime) -> None:
    """Append one log row per month of ``periods``."""
    written = (read_partitioned(spark, target_path, target_schema)
               .where(F.col("periodo").isin(periods))
               .groupBy("periodo").count())
    entries = written.select(
        F.lit(table_name).alias("table_name"),
        F.col("periodo"),
        F.col("count").cast("bigint").alias("rows"),
        F.lit(run_ts).cast("timestamp_ntz").alias("run_ts"),
    )
    entries.coalesce(1).write.mode("append").parquet(log_path)


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA).parquet(log_path)
