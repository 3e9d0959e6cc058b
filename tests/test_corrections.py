"""Values at the edges: long numbers, odd request dates, blanks in exports, months without rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from medlake.plans import emergency, noshow, staging, warehouse
from medlake.session import new_work_dir
from medlake.sources.load_log import read_log
from medlake.sources.sinks import export_csv, overwrite_periods, read_csv_text, replicate_periods
from medlake.sources.tables import read_partitioned


def test_sequences_of_any_length_order_as_numbers(spark):
    df = spark.createDataFrame([("9",), ("0010",), ("9999999999999999999",), ("10000000000000000000",), ("x",)], "s string")
    got = [r["s"] for r in df.withColumn("n", emergency.sequence_number("s")).where("n is not null").orderBy("n").collect()]
    assert got == ["9", "0010", "9999999999999999999", "10000000000000000000"]


def test_ages_with_many_zeros(spark):
    df = spark.createDataFrame([("0" * 60 + "45",), ("0",), ("110",), ("1" * 50,), (" 7 ",)], "age string")
    assert [r[0] for r in df.select(noshow.whole_age("age")).collect()] == [45, None, None, None, 7]


def test_request_dates_are_repaired(spark):
    created = dt.datetime(2024, 1, 10, 9)
    requests = [dt.date(2024, 1, 5), dt.date(2024, 1, 12), None, dt.date(1, 1, 1)]
    df = spark.createDataFrame([(r, created) for r in requests], "fecha_solicitud date, fecha_creacion timestamp")
    got = [r[0] for r in df.select(staging.analysis_date()).collect()]
    assert got == [dt.date(2024, 1, 10), dt.date(2024, 1, 12), dt.date(2024, 1, 10), dt.date(2024, 1, 10)]


def test_exported_blanks_and_empty_texts_come_back(spark):
    rows = [(" a ", "1"), ("", "2"), (None, "3"), ('b,"c"\nd', "4")]
    path = new_work_dir(spark, "csv-test")
    export_csv(spark.createDataFrame(rows, "t string, n string"), path)
    assert sorted(map(tuple, read_csv_text(spark, path, ["t", "n"]).collect()), key=lambda r: r[1]) == rows


def _facts(spark, rows):
    return spark.createDataFrame(rows, "v int, anio string, periodo string")


def test_a_second_load_keeps_other_months_and_logs_only_written_ones(spark):
    target, log = new_work_dir(spark, "load-test"), new_work_dir(spark, "log-test")
    first, second = dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1)
    warehouse.load_periods(spark, _facts(spark, [(1, "2024", "202401"), (2, "2024", "202402")]), target, "t", log, first)
    warehouse.load_periods(spark, _facts(spark, [(3, "2024", "202402"), (4, "2024", "202402")]), target, "t", log, second,
                           periods=["202401", "202402"])
    kept = read_partitioned(spark, target, _facts(spark, []).schema)
    assert {(r["v"], r["periodo"]) for r in kept.collect()} == {(1, "202401"), (3, "202402"), (4, "202402")}
    logged = {(r["periodo"], r["rows"]) for r in read_log(spark, log).where(F.col("run_ts") == F.lit(second).cast("timestamp_ntz")).collect()}
    assert logged == {("202402", 2)}


def test_a_month_empty_at_the_source_is_emptied_at_the_destination(spark):
    source, target = new_work_dir(spark, "source-test"), new_work_dir(spark, "target-test")
    overwrite_periods(_facts(spark, [(1, "2024", "202401")]), source)
    overwrite_periods(_facts(spark, [(8, "2024", "202402"), (9, "2024", "202403")]), target)
    schema = _facts(spark, []).schema
    replicate_periods(spark, source, target, schema, ["202401", "202402"])
    assert {r["v"] for r in read_partitioned(spark, target, schema).collect()} == {1, 9}
