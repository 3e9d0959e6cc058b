"""Loads into an existing warehouse, rebuilt months, catalogue definitions and single-value lookups."""

from __future__ import annotations

import datetime as dt
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from medlake import jobs
from medlake.operators.joins import lookup_scalar
from medlake.plans import warehouse
from medlake.session import new_work_dir
from medlake.sources.sinks import backfill, overwrite_periods, reload_dimension
from medlake.sources.tables import read_partitioned
from tests.compare import rows_of_spark
from tests.conftest import data_dir


def _facts(spark, *rows):
    return spark.createDataFrame(list(rows), "v int, dia date, anio string, periodo string")


def _row(v, month, day=1):
    return v, dt.date(2024, month, day), "2024", f"2024{month:02d}"


def test_backfill_rebuilds_whole_months_and_no_others(spark):
    target, schema = new_work_dir(spark, "backfill-test"), _facts(spark).schema
    overwrite_periods(_facts(spark, *[_row(m, m) for m in range(1, 7)]), target)
    new = _facts(spark, _row(10, 1), _row(20, 2, 1), _row(21, 2, 29), _row(40, 4, 30), _row(50, 5))
    for _ in range(2):
        assert backfill(new, target, "dia", "2024-02-10", "2024-04-02") == ["202402", "202403", "202404"]
        assert sorted(r.v for r in read_partitioned(spark, target, schema).collect()) == [1, 3, 5, 6, 20, 21, 40]


def test_backfill_schedules_returns_the_months_touched(spark):
    folder = data_dir("odd")
    shifts = jobs.Tables(spark, folder).shifts
    want = shifts.where((F.col("properfec") >= "2024-02-01") & (F.col("properfec") < "2024-06-01"))
    assert rows_of_spark(jobs.backfill_schedules(spark, folder)) == rows_of_spark(want)


def test_a_load_computes_its_rows_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    fact = _facts(spark, *[_row(m, m) for m in range(1, 5)])
    fact = fact.mapInArrow(count, fact.schema)
    loaded = warehouse.load_periods(spark, fact, new_work_dir(spark, "once"), "t", new_work_dir(spark, "once-log"), dt.datetime(2024, 9, 1))
    assert loaded.count() == 4 and seen.value == 4


def test_refresh_restates_recent_months_and_reports_failures(spark):
    root, first, second = new_work_dir(spark, "refresh-test"), dt.datetime(2024, 4, 5), dt.datetime(2024, 5, 5)

    def run(rows, as_of, n, at):
        def broken(_):
            raise RuntimeError("source unavailable")
        report = warehouse.refresh_warehouse(spark, root, {"broken": broken, "good": lambda _: _facts(spark, *rows)}, as_of, n, at)
        return {r.fact: (r.status, r.months) for r in report.collect()}

    assert run([_row(m, m) for m in (1, 2, 3, 4)], "2024-04-05", None, first) == {
        "broken": ("failed", []), "good": ("ok", ["202401", "202402", "202403"])}
    assert run([_row(m * 10, m) for m in (1, 2, 4, 5)] + [_row(41, 4)], "2024-05-05", 2, second)["good"] == ("ok", ["202404"])
    held = {(r.periodo, r.rows, r.run_ts) for r in warehouse.warehouse_months(spark, root, ["good"]).collect()}
    assert held == {("202401", 1, first), ("202402", 1, first), ("202403", 1, first), ("202404", 2, second)}


def test_facts_are_loaded_side_by_side(spark):
    root, both = new_work_dir(spark, "refresh-test"), Barrier(2, timeout=60)

    def fact(_):
        both.wait()
        return _facts(spark, _row(1, 1), _row(2, 2))
    report = warehouse.refresh_warehouse(spark, root, {"one": fact, "two": fact}, "2024-04-05")
    assert [(r.fact, r.status, r.months, r.error) for r in report.collect()] == [
        (name, "ok", ["202401", "202402"], None) for name in ("one", "two")]
    held = warehouse.warehouse_months(spark, root, ["one", "two"]).where("rows = 1 and run_ts is not null")
    assert held.count() == 4


def test_a_catalogue_keeps_its_definition(spark):
    target = new_work_dir(spark, "catalogue-test")
    spark.createDataFrame([("01", 1, "a")], "code string, rank int, label string").write.parquet(target)
    reload_dimension(spark.createDataFrame([("7", "02")], "RANK string, code string"), target)
    back = spark.read.parquet(target)
    assert [(f.name, f.dataType.simpleString()) for f in back.schema] == [("code", "string"), ("rank", "int"), ("label", "string")]
    assert list(map(tuple, back.collect())) == [("02", 7, None)]
    for bad in (spark.createDataFrame([("x", "03")], "rank string, code string"), spark.createDataFrame([(1,)], "other int")):
        with pytest.raises(Exception):
            reload_dimension(bad, target)
        assert list(map(tuple, spark.read.parquet(target).collect())) == [("02", 7, None)]


def test_a_single_value_must_be_unambiguous(spark):
    dim = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), ("b", 3)], "k string, v int")
    found = lookup_scalar(spark.createDataFrame([("a",), ("c",), (None,)], "key string"), dim, [("key", "k")], "v")
    assert {r.key: r.v for r in found.collect()} == {"a": 1, "c": None, None: None}
    with pytest.raises(Exception, match="ambiguous for k=b"):
        lookup_scalar(spark.createDataFrame([("b",)], "key string"), dim, [("key", "k")], "v").collect()
