"""Top-k search of a stated set of query vectors against all vectors, block by block."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows and queries that meet in one group.
ROWS = 8192
QUERIES = 1024


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str, zero: bool = True) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the vectors that take part.

    Left out are rows without an id, vectors that are null, empty or hold null or
    non-finite components, those of another dimension than most, and zero vectors
    unless ``zero``.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & (F.size("vector") > 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    if not zero:
        rows = rows.where(F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("vector") == (usual["size"] if usual else 0))


def search_blocks(rows: DataFrame, queries: DataFrame, k: int,
                  search: Callable[[pd.DataFrame, pd.DataFrame], tuple], score_type: str) -> DataFrame:
    """Run ``search`` on every block of rows and queries of one ``cell`` and merge the results.

    Both tables have ``id``, ``vector`` and ``cell``.  Cells are dealt out in blocks of
    bounded size, so one that holds most rows is spread over many tasks.
    ``search(queries, rows)`` gets a block of each with all their columns and returns the
    query's place, the neighbour's id and the score of up to ``k`` results per query.
    Returns ``query_id``, ``rank``, ``id`` and ``score``.
    """
    def blocks(table: DataFrame, size: int) -> DataFrame:
        return table.groupBy("cell").agg(F.ceil(F.count("*") / size).cast("int").alias("blocks"))

    counts = blocks(rows, ROWS).withColumnRenamed("blocks", "row_blocks").join(
        blocks(queries, QUERIES).withColumnRenamed("blocks", "query_blocks"), "cell")

    def dealt(table: DataFrame, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.col(own)).cast("int")
        return table.join(counts, "cell").select(*table.columns, block.alias(own[:-1]), F.explode(
            F.sequence(F.lit(0), F.col(other) - 1)).alias(other[:-1]))

    def task(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        at, found, score = search(right, left)
        return pd.DataFrame({"query_id": right["id"].to_numpy()[at], "id": found, "score": score})

    key = ["cell", "row_block", "query_block"]
    found = (dealt(rows, "row_blocks", "query_blocks").groupBy(*key)
             .cogroup(dealt(queries, "query_blocks", "row_blocks").groupBy(*key))
             .applyInPandas(task, f"query_id long, id long, score {score_type}"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
