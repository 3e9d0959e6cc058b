"""Exports, paging, range copies and catalogue refresh."""

from __future__ import annotations

from collections import Counter

import pytest

from medlake import jobs
from medlake.plans.sql import job_sql
from medlake.session import new_work_dir
from medlake.sources import sinks
from tests.compare import assert_same, duck
from tests.conftest import data_dir

SQL_JOBS = ["export_csv", "export_tables", "limit_page", "copy_large_table", "refresh_catalogues"]


@pytest.mark.parametrize("name", SQL_JOBS)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    assert_same(getattr(jobs, name)(spark, folder), duck(folder), job_sql(name))


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_pages_partition_the_table(spark):
    folder = data_dir("odd")
    whole = _rows(jobs.Tables(spark, folder).appointments)
    total = sum(whole.values())
    pages = Counter()
    for k in range(0, total, 5000):
        pages += _rows(jobs.limit_page(spark, folder, n=5000, k=k))
    assert pages == whole


@pytest.mark.parametrize("pieces", [1, 3, 17])
def test_copy_whatever_the_pieces(spark, pieces):
    folder = data_dir("odd")
    src = jobs.Tables(spark, folder).appointments
    assert _rows(jobs.copy_large_table(spark, folder, pieces)) == _rows(src)


def test_export_without_header(spark):
    folder = data_dir("sf0.01")
    n = jobs.Tables(spark, folder).appointments.count()
    assert jobs.export_csv(spark, folder, header=False).count() == n


def test_export_stamp_is_never_overwritten(spark):
    root = new_work_dir(spark, "stamp")
    df = spark.range(3)
    sinks.export_tables(spark, {"t": df}, root, "20260101_000000").collect()
    with pytest.raises(Exception):
        sinks.export_tables(spark, {"t": df}, root, "20260101_000000")


def test_refresh_as_text_keeps_nulls_and_reports_failures(spark):
    root = new_work_dir(spark, "refresh")
    src = spark.createDataFrame([("007", None, 3)], "COD string, Label string, N int")

    def broken():
        raise RuntimeError("source unavailable")

    report = sinks.refresh_catalogues(
        spark, {"good": lambda: src, "bad": broken},
        {"good": f"{root}/good", "bad": f"{root}/bad"}, as_text=True)
    status = {r["catalogue"]: r["status"] for r in report.collect()}
    assert status == {"good": "ok", "bad": "failed"}
    back = spark.read.parquet(f"{root}/good")
    assert back.columns == ["cod", "label", "n"]
    assert [tuple(r) for r in back.collect()] == [("007", None, "3")]


def test_a_large_copy_gets_more_pieces(spark):
    path = f"{new_work_dir(spark, 'copy-test')}/rows"
    sinks.copy_in_ranges(spark.range(1000), path, "id", 2, rows_each=100)
    copied = spark.read.parquet(path)
    assert len(copied.inputFiles()) == 10
    assert sorted(r["id"] for r in copied.collect()) == list(range(1000))
