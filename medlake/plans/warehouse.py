"""Monthly warehouse loads: compute a fact, replace its months, log the load.

A load is one Spark plan over all the months it covers: the fact is
computed and written once with dynamic partition overwrite (only months with
rows are replaced), a load-log row is appended per month, and the written
months are read back.  Reading back cuts the lineage, so consumers of the
result never recompute the joins.

A refresh loads several facts into a warehouse that already exists, as the
monthly run does: ``<root>/<fact>`` holds each fact and ``<root>/load_log`` the log.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.sources.load_log import log_load, read_log
from medlake.sources.periods import closed_months_before, month_of
from medlake.sources.sinks import overwrite_periods
from medlake.sources.tables import period_filter, read_partitioned


def write_fact(spark: SparkSession, fact: DataFrame, target: str, table_name: str, log_path: str | None,
               run_ts: dt.datetime, periods: Iterable[str] | None = None) -> list[str]:
    """Write ``fact`` into ``target`` by month and log it; return the months replaced."""
    loaded = overwrite_periods(fact, target, periods=periods)
    if log_path and loaded:
        log_load(spark, log_path, table_name, target, fact.schema, loaded, run_ts)
    return loaded


def load_periods(spark: SparkSession, fact: DataFrame, target: str, table_name: str,
                 log_path: str | None, run_ts: dt.datetime,
                 periods: Iterable[str] | None = None,
                 columns: list[str] | None = None) -> DataFrame:
    """Write ``fact`` into ``target`` by month, log it, and return the written months.

    ``periods`` restricts the load to those months (others are neither
    written nor logged, and a month without rows keeps its old ones and is not
    logged); without it every month present in ``fact`` is
    replaced.
    """
    declared = list(periods) if periods is not None else None
    loaded = write_fact(spark, fact, target, table_name, log_path, run_ts, declared)
    listed = loaded if declared is None else declared
    written = read_partitioned(spark, target, fact.schema)
    if listed:
        written = written.where(period_filter(listed))
    else:
        written = written.where(F.lit(False))
    return written.select(*(columns or fact.columns))


def restate_recent(spark: SparkSession, build: Callable[[Column], DataFrame], target: str,
                   table_name: str, log_path: str | None, as_of, n: int = 2,
                   include_current: bool = False,
                   run_ts: dt.datetime | None = None) -> DataFrame:
    """Recompute the last ``n`` closed months before ``as_of`` (and its month if asked).

    ``build`` gets the test for those months and applies it to its inputs, so that only
    their rows are read, late records included.  Only the restated months are replaced
    and logged.
    """
    months = closed_months_before(as_of, n, include_current)
    recent = period_filter(months)
    fact = build(recent).where(recent)
    return load_periods(spark, fact, target, table_name, log_path,
                        run_ts or dt.datetime.now().replace(microsecond=0), periods=months)


def refresh_warehouse(spark: SparkSession, root: str, facts: Mapping[str, Callable[[Column], DataFrame]], as_of,
                      n: int | None = None, run_ts: dt.datetime | None = None) -> DataFrame:
    """Load the closed months of several facts into the warehouse at ``root``.

    ``facts`` builds each fact by the name of its table; it gets the test for the wanted
    months, to leave out input that cannot matter to them.  All months before that of
    ``as_of`` are loaded, or the last ``n`` of them; other months stay as they are, and
    so does a month without new rows.  A fact that fails keeps its old months and does
    not stop the others; facts are loaded side by side, so that one's last tasks leave no
    cores idle.  Returns one row per fact: ``fact``, ``status`` (``ok`` or
    ``failed``), ``months`` (those replaced), ``run_ts`` and ``error``.
    """
    run_ts = run_ts or dt.datetime.now().replace(microsecond=0)
    months = None if n is None else closed_months_before(as_of, n)
    wanted = F.col("periodo") < month_of(as_of) if months is None else period_filter(months)
    log_free = Lock()  # appends to one folder must not overlap

    def load(name: str, build: Callable[[Column], DataFrame]) -> tuple:
        try:
            target, fact = f"{root}/{name}", build(wanted).where(wanted)
            loaded = overwrite_periods(fact, target, periods=months)
            if loaded:
                with log_free:
                    log_load(spark, f"{root}/load_log", name, target, fact.schema, loaded, run_ts)
            return name, "ok", loaded, run_ts, None
        except Exception as error:  # the report tells; the other facts are loaded all the same
            return name, "failed", [], run_ts, str(error)

    with ThreadPoolExecutor(max(1, len(facts))) as pool:
        report = list(pool.map(inheritable_thread_target(spark)(load), facts.keys(), facts.values()))
    return spark.createDataFrame(report, "fact string, status string, months array<string>, run_ts timestamp_ntz, error string")


def warehouse_months(spark: SparkSession, root: str, facts: Iterable[str]) -> DataFrame:
    """What the warehouse holds: rows of each fact and month, and when a run last wrote them."""
    held = None
    for name in facts:
        rows = (spark.read.schema("anio string, periodo string").parquet(f"{root}/{name}")
                .groupBy("periodo").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("fact"), "*"))
        held = rows if held is None else held.unionByName(rows)
    last = (read_log(spark, f"{root}/load_log").groupBy(F.col("table_name").alias("fact"), "periodo")
            .agg(F.max("run_ts").alias("run_ts")))
    return held.join(last, ["fact", "periodo"], "left")
