"""Find the parts of texts that an earlier text already has, without comparing every window.

Neighbouring windows that share their smallest gram form a run.  If all a run covers
occurs in an earlier text, so do its windows.  Only where texts share a gram but not
the whole run (the edges of passages) are single windows compared, wherever a distinct
run stands in the first text that has it; the caller says how.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from medlake.llm.rolling import content_runs
from medlake.llm.text_batches import blocks_of_rows, stored

_LAST = (1 << 63) - 1


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """The rows as ``_id``, ``_key``, ``_text`` and ``_rest``, and ``id``, ``text_key`` and ``text`` alone.

    A row without an id counts as the last one; the key keeps apart texts of equal ids.
    ``_rest`` holds the other columns, whatever they are called; :func:`own_columns` brings them back.
    """
    keyed = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST)).alias("_id"), F.xxhash64(text_col).alias("_key"),
                        F.col(text_col).alias("_text"), F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_col)).alias("_rest"))
    return keyed, keyed.select(F.col("_id").alias("id"), F.col("_key").alias("text_key"), F.col("_text").alias("text"))


def own_columns(columns: list[str], text_col: str) -> list[Column]:
    """The columns of the rows that :func:`keyed_texts` was given."""
    return [F.col("_text").alias(c) if c == text_col else F.col("_rest")[c].alias(c) for c in columns]


def _runs(batches: Iterable[pa.RecordBatch], symbols: Callable[[str], np.ndarray], window: int, gram: int
          ) -> Iterator[pa.RecordBatch]:
    for rows, texts in blocks_of_rows(batches, text_at=2):
        found = [content_runs(symbols(t), window, gram) for t in texts]
        sizes = [len(f[0]) for f in found]
        label, covered, start, count = (np.concatenate(x) for x in zip(*found))
        at = pa.array(np.repeat(np.arange(len(texts)), sizes))
        yield pa.record_batch({"label": label, "covered": covered, "id": rows.column(0).take(at),
                               "text_key": rows.column(1).take(at), "start": start, "count": count})


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal intervals of overlapping or touching ones."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    first = np.append(True, starts[1:] > reach[:-1])
    return starts[first], reach[np.append(first[1:], True)]


def covered(runs: list, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximal intervals covered by the windows of ``runs`` (structs of start and count)."""
    start, count = (np.array([r[k] for r in runs], np.int64) for k in ("start", "count"))
    return merged(start, start + count + window - 1)


def cut_texts(rows: DataFrame, columns: list[str], text_col: str, added: str,
              cut: Callable[[str, list | None], tuple]) -> DataFrame:
    """The ``columns`` of ``rows`` and those that ``cut`` makes of each text and its ``_runs``.

    ``added`` declares the new columns as a schema text; they replace columns of the same
    names.  ``rows`` are those of :func:`keyed_texts` with ``_runs``.  Texts are cut a block at a time, so a task holds few of them at once.
    """
    new_fields = StructType.fromDDL(added)
    kept = [c for c in columns if c not in new_fields.names]
    source = rows.select("_runs", "_text", "_rest")
    schema = StructType(source.schema.fields[1:] + new_fields.fields)
    made, names = to_arrow_schema(new_fields), schema.names

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in blocks_of_rows(batches, text_at=1):
            new = zip(*(cut(text, runs) for text, runs in zip(texts, block.column(0).to_pylist())))
            arrays = [pa.array(values, field.type) for values, field in zip(new, made)]
            yield pa.RecordBatch.from_arrays([block.column(1), block.column(2), *arrays], names=names)

    return source.mapInArrow(task, schema).select(*own_columns(kept, text_col), *new_fields.names)


def repeated_runs(docs: DataFrame, symbols: Callable[[str], np.ndarray], window: int, gram: int,
                  compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The windows of each text that a text with a smaller id has.

    ``docs`` has ``id``, ``text_key`` and ``text``; ``symbols`` turns a text into
    hashes of what windows consist of.  ``compare`` gets texts with an array
    ``runs`` and returns ``id``, ``text_key`` and ``start`` of their repeated windows.
    Returns ``_id``, ``_key`` and ``_runs`` (array of ``start`` and ``count``).
    """
    runs = stored(docs.mapInArrow(lambda b: _runs(b, symbols, window, gram),
                                  "label long, covered long, id long, text_key long, start long, count long"), "runs")
    repeated = runs.groupBy("label", "covered").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where("last_id > first_id")
    whole = runs.join(repeated, ["label", "covered"]).where("id > first_id").select("id", "text_key", "start", "count")
    labels = runs.groupBy("label").agg(F.min("covered").alias("a"), F.max("covered").alias("b"),
                                       F.min("id").alias("c"), F.max("id").alias("d")).where("a <> b and c <> d").select("label")
    # stored, so that the join can split a common label over tasks
    mixed = stored(runs.join(labels, "label"), "mixed-runs")
    first = mixed.groupBy("label", "covered").agg(F.min("id").alias("id"))
    edges = (mixed.join(first, ["label", "covered", "id"]).groupBy("id", "text_key")
             .agg(F.collect_set(F.struct("start", "count")).alias("runs")))
    single = compare(docs.join(edges, ["id", "text_key"]).select("id", "text_key", "text", "runs"))
    return (whole.unionByName(single.withColumn("count", F.lit(1).cast("long")))
            .groupBy(F.col("id").alias("_id"), F.col("text_key").alias("_key"))
            .agg(F.sort_array(F.collect_set(F.struct("start", "count"))).alias("_runs")))
