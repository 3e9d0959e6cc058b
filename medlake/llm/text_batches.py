"""Helpers shared by the operators that read whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from medlake.session import new_work_dir

#: Characters handled at once inside a task, so that very long texts come alone.
CHARS_AT_ONCE = 2_000_000

_kept: tuple[Any, Any] = (None, None)


def worker_cache(name: Any, make: Callable[[], Any]) -> Any:
    """An object that a Python worker keeps between tasks.

    A worker keeps one at a time: asking for another lets go of it, so the caches
    of successive jobs do not add up.
    """
    global _kept
    if _kept[0] != name:
        _kept = (None, None)
        _kept = (name, make())
    return _kept[1]


def release_worker_cache() -> None:
    """Let go of what an earlier job left in this Python worker."""
    global _kept
    _kept = (None, None)


def blocks_of_rows(batches: Iterable[pa.RecordBatch], text_at: int = 1
                   ) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Yield slices of the batches with their texts (null becomes empty).

    A slice ends once its texts hold ``CHARS_AT_ONCE`` characters, so memory
    follows the longest text and not the number of rows in an Arrow batch.
    """
    for batch in batches:
        column, begin, texts, size = batch.column(text_at), 0, [], 0
        for at, value in enumerate(column):
            text = value.as_py() or ""
            texts.append(text)
            size += len(text)
            if size >= CHARS_AT_ONCE:
                yield batch.slice(begin, at + 1 - begin), texts
                begin, texts, size = at + 1, [], 0
        if texts:
            yield batch.slice(begin), texts


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and return the written table.

    The files cut the lineage: a lost executor rereads them instead of
    repeating the work before them.
    """
    spark: SparkSession = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
