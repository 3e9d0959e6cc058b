"""Streaming ingestion: exactly-once appends and watermarked daily counts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from medlake.sources.tables import scan_table
from medlake.streaming import ingest
from tests.conftest import data_dir


def _multiset(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_ingest_appends_each_extract_once(spark):
    folder = data_dir("sf0.001")
    src = scan_table(spark, folder, "appointments")
    work = tempfile.mkdtemp(prefix="medlake-stream-")
    landing, target, ckpt = (os.path.join(work, n) for n in ("landing", "target", "ckpt"))
    src.repartition(3).write.parquet(landing)

    def run():
        q = ingest.ingest_extracts(spark, landing, src.schema, target, ckpt, "fecha_cita",
                                   max_files_per_trigger=1)
        q.awaitTermination(300)
        assert q.exception() is None

    run()
    cols = src.columns
    once = _multiset(spark.read.schema(src.schema).parquet(target), cols)
    assert once == _multiset(src, cols)
    run()
    assert _multiset(spark.read.schema(src.schema).parquet(target), cols) == once
    src.repartition(2).write.mode("append").parquet(landing)
    run()
    twice = _multiset(spark.read.schema(src.schema).parquet(target), cols)
    assert twice == Counter({k: 2 * v for k, v in once.items()})


def test_daily_counts_close_days_behind_the_watermark(spark):
    work = tempfile.mkdtemp(prefix="medlake-stream-")
    landing, target, ckpt = (os.path.join(work, n) for n in ("landing", "target", "ckpt"))
    schema = "unidad string, momento timestamp"
    day = dt.datetime(2024, 1, 1, 8)
    first = [("01", day + dt.timedelta(days=d, hours=h)) for d in range(5) for h in range(d + 1)]
    second = [("02", day + dt.timedelta(days=10)), ("01", day)]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(os.path.join(landing, "a"))
    spark.createDataFrame(second, schema).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(work, "later"))
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
                   .option("recursiveFileLookup", "true").parquet(landing))
    counts = ingest.daily_counts(stream, "momento", ["unidad"], "2 days")
    q = ingest.write_daily_counts(counts, target, ckpt)
    q.awaitTermination(300)
    for f in os.listdir(os.path.join(work, "later")):
        if f.endswith(".parquet"):
            os.makedirs(os.path.join(landing, "b"), exist_ok=True)
            os.link(os.path.join(work, "later", f), os.path.join(landing, "b", f))
    q = ingest.write_daily_counts(counts, target, ckpt)
    q.awaitTermination(300)
    got = {(r["fecha"], r["unidad"]): r["registros"] for r in spark.read.parquet(target).collect()}
    want = {(dt.date(2024, 1, 1) + dt.timedelta(days=d), "01"): d + 1 for d in range(5)}
    assert got == want
