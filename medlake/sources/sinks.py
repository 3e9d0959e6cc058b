"""Writing warehouse tables.

Facts are Parquet partitioned by ``anio`` and ``periodo``.  Every write of a
fact uses *dynamic* partition overwrite: only the partitions that receive
rows are replaced, so an empty extract never clears a month, other months
are never touched and rerunning a load gives the same table.  Spark stages
the new files in a hidden folder and moves each partition into place when
the job commits, so readers see either the old or the new month.

Nothing here collects rows to the driver.  The only driver-side values are
parameters (period lists) and the names of a table's files, which tell the
months that a write replaced without reading or computing its rows again.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from medlake.session import new_work_dir, stored
from medlake.sources.periods import month_bounds, months_between, months_touched, as_date
from medlake.sources.tables import PERIOD_COLUMNS, period_filter, read_partitioned


def overwrite_periods(df: DataFrame, path: str, periods: Iterable[str] | None = None,
                      clear_empty: bool = False,
                      partition_by: tuple[str, ...] = PERIOD_COLUMNS,
                      sort_within: Iterable[str] = ()) -> list[str]:
    """Replace the month partitions of ``path`` that ``df`` has rows for; return those months.

    The rows are computed and written once.

    ``periods`` declares the months of the run: rows of other months are not
    written.  A declared month without rows keeps its old data unless
    ``clear_empty`` is set, in which case it is emptied.  ``sort_within``
    orders rows inside each file so that Parquet min/max statistics help
    later filters.
    """
    declared = sorted(set(periods)) if periods is not None else None
    if declared is not None:
        df = df.where(period_filter(declared))
    before = _files(df.sparkSession, path)
    out = spread_by_partition(df, partition_by)
    sort_cols = list(sort_within)
    if sort_cols:
        out = out.sortWithinPartitions(*sort_cols)
    (out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path))
    written = {m[1] for name in _files(df.sparkSession, path) - before if (m := _PERIOD_FOLDER.search(name))}
    if clear_empty and declared:
        _clear_periods(df, path, [p for p in declared if p not in written])
    return sorted(written)


_PERIOD_FOLDER = re.compile(r"/periodo=(\d+)/")


def _files(spark: SparkSession, path: str) -> set[str]:
    """Names of the files of a period-partitioned table, none if it does not exist yet."""
    try:
        return set(spark.read.schema("anio string, periodo string").parquet(path).inputFiles())
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()


def spread_by_partition(df: DataFrame, partition_by: Iterable[str] = PERIOD_COLUMNS) -> DataFrame:
    """Rows shuffled by the partition columns, for writing few files per month.

    A rebalance: each writing task holds one month, so it writes one file
    per month, and adaptive execution splits a large month into tasks of
    the advisory size and merges small ones.  Unlike a range repartition it
    needs no sampling pass over the input.
    """
    return df.hint("rebalance", *partition_by)


def _clear_periods(df: DataFrame, path: str, periods: list[str]) -> None:
    """Empty the given months: write a zero-row extract over each partition."""
    spark = df.sparkSession
    data_cols = [c for c in df.columns if c not in PERIOD_COLUMNS]
    empty = spark.createDataFrame([], df.select(*data_cols).schema)
    for period in periods:
        (empty.write.mode("overwrite")
            .parquet(f"{path}/anio={period[:4]}/periodo={period}"))


def append_rows(df: DataFrame, path: str,
                partition_by: tuple[str, ...] = PERIOD_COLUMNS) -> None:
    """Append rows, each routed to the partition of its own ``anio`` and ``periodo``."""
    (spread_by_partition(df, partition_by)
       .write.mode("append").partitionBy(*partition_by).parquet(path))


def replace_days(spark: SparkSession, path: str, new_rows: DataFrame, date_col: str,
                 start: str | dt.date, end: str | dt.date) -> None:
    """Replace the rows of days ``start`` to ``end`` (inclusive) inside their months.

    Rows of the touched months whose date lies outside the range, or is
    NULL, are kept.  The merged months are first written to a fresh work
    folder (a job cannot overwrite the files it is reading) and then swapped
    in; a touched month that ends up with no rows is emptied.
    """
    start_d, end_d = as_date(start), as_date(end)
    months = months_touched(start_d, end_d)
    schema = new_rows.schema
    in_range = (F.col(date_col) >= F.lit(start_d)) & (F.col(date_col) <= F.lit(end_d))
    kept = (read_partitioned(spark, path, schema)
            .where(period_filter(months))
            .where(~in_range | F.col(date_col).isNull()))
    merged = kept.unionByName(new_rows.where(in_range))
    stage = new_work_dir(spark, "replace_days")
    merged.write.mode("overwrite").partitionBy(*PERIOD_COLUMNS).parquet(stage)
    staged = read_partitioned(spark, stage, schema)
    overwrite_periods(staged, path, periods=months, clear_empty=True)


def replicate_periods(spark: SparkSession, source_path: str, target_path: str,
                      schema, periods: Iterable[str]) -> None:
    """Copy the listed months from one store to another, replacing them there.

    Only the listed partitions of the source are read; a listed month that is
    empty there becomes empty at the destination.
    """
    chosen = list(periods)
    source = read_partitioned(spark, source_path, schema).where(period_filter(chosen))
    overwrite_periods(source, target_path, periods=chosen, clear_empty=True)


def backfill(df: DataFrame, path: str, date_col: str,
             start: str | dt.date, end: str | dt.date) -> list[str]:
    """Rebuild every calendar month from ``start``'s month to ``end``'s month.

    The range is widened to whole months, filtered once on the bare date
    column (so the filter reaches the scan) and written in one job.
    A month without rows keeps its old ones.  Returns the months of the range.
    """
    months = months_touched(start, end)
    first, _ = month_bounds(months[0])
    _, after = month_bounds(months[-1])
    rows = df.where((F.col(date_col) >= F.lit(first)) & (F.col(date_col) < F.lit(after)))
    overwrite_periods(rows, path, periods=months)
    return months


def month_range(first: str, last: str) -> list[str]:
    """Months ``first`` to ``last`` (``yyyyMM``), inclusive."""
    return months_between(first, last)


def export_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write a table as one folder of comma-separated parts.

    Dates are ``yyyy-MM-dd`` and timestamps ``yyyy-MM-dd HH:mm:ss``; NULL is
    an empty field, an empty text is two quotes, blanks stay, and a text holding a comma, quote or line break is quoted,
    with quotes doubled.
    """
    (df.write.mode("overwrite")
       .option("header", str(header).lower())
       .option("dateFormat", "yyyy-MM-dd")
       .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
       .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
       .option("quote", '"')
       .option("escape", '"')
       .option("nullValue", "")
       .option("emptyValue", '""')
       .option("ignoreLeadingWhiteSpace", "false")
       .option("ignoreTrailingWhiteSpace", "false")
       .csv(path))


def read_csv_text(spark: SparkSession, path: str, columns: list[str], header: bool = True) -> DataFrame:
    """Read an :func:`export_csv` folder back with every column as text."""
    from pyspark.sql.types import StringType, StructField, StructType
    schema = StructType([StructField(c, StringType()) for c in columns])
    return (spark.read.schema(schema)
            .option("header", str(header).lower())
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", "true")
            .option("nullValue", "\u0000")
            .option("emptyValue", "")
            .csv(path))


def export_tables(spark: SparkSession, tables: Mapping[str, DataFrame], root: str,
                  stamp: str) -> DataFrame:
    """Write each table whole to ``<root>/<stamp>/<name>``.

    A stamp folder is never overwritten: writing an existing one fails.
    Returns one row per table with the number of rows written, counted from
    the files just written.
    """
    counts = None
    for name, df in tables.items():
        target = f"{root.rstrip('/')}/{stamp}/{name}"
        df.write.mode("errorifexists").parquet(target)
        one = (spark.read.parquet(target).groupBy().count()
               .select(F.lit(name).alias("table_name"), F.lit(stamp).alias("stamp"),
                       F.col("count").alias("rows")))
        counts = one if counts is None else counts.unionByName(one)
    return counts


def copy_in_ranges(df: DataFrame, path: str, split_column: str, pieces: int, rows_each: int = 500_000) -> None:
    """Copy a table in ``pieces`` key ranges of ``split_column``, or more if they would pass ``rows_each`` rows.

    Pieces are ranges of the split column (sampled bounds), not row offsets,
    so no row is lost or copied twice whatever the order of the source;
    NULL keys go to the first range.  A hash of the row breaks ties inside
    the ranges, so one very frequent key (or NULL) is shared by several
    pieces instead of filling one.  A rerun overwrites the copy.
    """
    pieces = max(pieces, -(-df.count() // rows_each))
    salted = df.withColumn("__tie", F.xxhash64(*[F.col(c) for c in df.columns]))
    (salted.repartitionByRange(pieces, F.col(split_column).asc_nulls_first(), F.col("__tie"))
       .drop("__tie").write.mode("overwrite").parquet(path))


def reload_dimension(df: DataFrame, target: str, keep_definition: bool = True) -> None:
    """Replace all rows of a catalogue table.

    An existing table keeps its definition: new rows are matched by column name,
    whatever their order, and cast to its types.  A column that the new rows lack
    becomes NULL; one that the table lacks, or a value that does not fit its type, is
    an error that leaves the table as it was.  ``df`` may read the table itself.
    """
    spark = df.sparkSession
    try:
        old = spark.read.parquet(target).schema if keep_definition else None
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        old = None
    if old is not None:
        given = {c.lower(): c for c in df.columns}
        if unknown := sorted(set(given) - {f.name.lower() for f in old}):
            raise ValueError(f"{target} has no column {', '.join(unknown)}")
        df = df.select(*[(F.col(f"`{given[f.name.lower()]}`") if f.name.lower() in given else F.lit(None))
                         .cast(f.dataType).alias(f.name) for f in old])
    # computed in full before the old rows go
    stored(df, "catalogue").write.mode("overwrite").parquet(target)


def refresh_catalogues(spark: SparkSession, sources: Mapping[str, Callable[[], DataFrame]],
                       targets: Mapping[str, str], as_text: bool = False,
                       keep_definition: bool = False) -> DataFrame:
    """Replace each listed catalogue from its source, all in one run.

    Column names are lower-cased; with ``as_text`` every value becomes text
    (NULL stays NULL).  With ``keep_definition`` an existing target keeps
    its column names, order and types, and the new rows are cast to them.
    A failing catalogue does not stop the others.  Returns one row per
    catalogue: name, target, status (``ok`` or ``failed``), rows written and
    the error text.
    """
    report = []
    for name, build in sources.items():
        target = targets[name]
        try:
            df = build()
            df = df.select(*[F.col(f"`{c}`").alias(c.lower()) for c in df.columns])
            if as_text:
                df = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
            reload_dimension(df, target, keep_definition)
            report.append((name, target, "ok", spark.read.parquet(target).count(), None))
        except Exception as exc:
            report.append((name, target, "failed", None, str(exc)))
    # One row per listed catalogue.
    return spark.createDataFrame(report, "catalogue string, target string, status string, "
                                         "rows bigint, error string")
