"""Reading tables.

Tables are Parquet folders or files named after the table under a root
folder.  Readers never collect: they return lazy DataFrames, so Catalyst
pushes filters and column pruning down to the scan.  Period-partitioned
warehouse tables are read with an explicit schema so that the ``anio`` and
``periodo`` partition values stay text (partition discovery would otherwise
turn ``'202401'`` into an integer).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PERIOD_COLUMNS = ("anio", "periodo")


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a whole table."""
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table as a stream, whether it is one file or a folder that files arrive in.

    The path is given as a pattern: the file source takes a plain path for a folder.
    """
    schema = scan_table(spark, root, name).schema
    return spark.readStream.schema(schema).parquet(table_path(root, name)[:-1] + "[t]")


class Tables:
    """Attribute access to the tables of one folder: ``Tables(spark, root).visits``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return scan_table(self.spark, self.root, name)


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written partitioned by period, keeping partition values as text."""
    return (spark.read.schema(schema)
            .option("basePath", path)
            .parquet(path)
            .select(*schema.fieldNames()))


def period_filter(periods: Iterable[str]) -> Column:
    """Rows whose ``periodo`` is a listed ``yyyyMM`` or whose ``anio`` is a listed ``yyyy``.

    Listing a value twice changes nothing: the predicate is a set test, so
    every row is returned once per occurrence in the table.  On a
    partitioned table both tests prune partitions at planning time.
    """
    months = sorted({p for p in periods if len(p) == 6})
    years = sorted({p for p in periods if len(p) == 4})
    bad = [p for p in periods if len(p) not in (4, 6)]
    if bad:
        raise ValueError(f"periods must be yyyy or yyyyMM: {bad}")
    test = F.lit(False)
    if months:
        test = test | F.col("periodo").isin(months)
    if years:
        test = test | F.col("anio").isin(years)
    return test


def scan_periods(df: DataFrame, periods: Iterable[str]) -> DataFrame:
    """Keep only the listed months or years of a period-partitioned table."""
    return df.where(period_filter(list(periods)))


def read_periods(spark: SparkSession, path: str, schema: StructType,
                 periods: Iterable[str]) -> DataFrame:
    """Read only the partitions of the listed months or years."""
    return scan_periods(read_partitioned(spark, path, schema), periods)


def scan_jdbc_ranges(spark: SparkSession, url: str, table: str, split_column: str,
                     lower: int, upper: int, pieces: int,
                     properties: dict[str, str] | None = None,
                     fetch_size: int = 10000) -> DataFrame:
    """Read a database table in ``pieces`` parallel key ranges.

    Each task reads one range of ``split_column`` (``lower``/``upper`` only
    set the stride; rows outside them fall into the first or last piece, and
    rows with a NULL key into the first), so the pieces cover the table
    without loss or overlap, unlike paging by row offset on a non-unique
    order.
    """
    reader = (spark.read.format("jdbc")
              .option("url", url)
              .option("dbtable", table)
              .option("partitionColumn", split_column)
              .option("lowerBound", str(lower))
              .option("upperBound", str(upper))
              .option("numPartitions", str(pieces))
              .option("fetchsize", str(fetch_size)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def scan_jdbc_query(spark: SparkSession, url: str, sql: str,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read the result of a query that the source database evaluates."""
    reader = spark.read.format("jdbc").option("url", url).option("query", sql)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
