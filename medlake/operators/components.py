"""Bringing together rows that are linked directly or through other rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlake.session import stored


def links_by_keys(rows: DataFrame, row_id: str, keys: Sequence[Sequence]) -> DataFrame:
    """Link rows that agree in any of ``keys``, each a list of columns; a NULL part never links.

    Every row is linked to the smallest row of its key only, so a key that very many
    rows share gives as many links as it has rows.
    """
    links = None
    for key in keys:
        parts = [part.alias(f"k{n}") for n, part in enumerate(key)]
        names = [f"k{n}" for n in range(len(parts))]
        given = rows.select(F.col(row_id).alias("a"), *parts).dropna(subset=names)
        found = given.join(given.groupBy(*names).agg(F.min("a").alias("b")), names).where("a <> b").select("a", "b")
        links = found if links is None else links.unionByName(found)
    return links.distinct()


def smallest_linked(links: DataFrame) -> DataFrame:
    """``a`` and ``b``, the smallest row that ``a`` is linked to over any number of links.

    Each pass hangs a row's larger neighbours on its smallest one, then its smaller
    neighbours; chains shrink fast and there are never more links than at the start.
    Rows that are the smallest of their group are not returned.
    """
    def hang(links: DataFrame, larger: bool) -> DataFrame:
        down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        seen = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else down
        lowest = seen.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        moved = seen.join(lowest, "a").where("b > a" if larger else "b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        return moved if larger else moved.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()

    links, before = stored(hang(links, False), "links"), None
    while True:
        # each link of a finished group points at a row that hangs on nothing
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links
        links, before = stored(hang(hang(links, True), False), "links"), now
