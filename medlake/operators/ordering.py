"""Sorting, paging and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medlake.session import stored


class Pages:
    """Pages of a large table in a fixed order (ascending, NULLs first).

    The table is sorted once by ranges, each task writing one range, and a directory
    of the ranges' row counts tells where any page lies.  A page then reads its own
    rows only, however deep it is: the files' statistics skip all other ranges.
    Successive offsets partition the table; rows that are equal in ``order`` may swap
    places from one ``Pages`` to the next, never between pages of the same one.
    """

    def __init__(self, df: DataFrame, order: Sequence[str]):
        number = F.monotonically_increasing_id()
        self.columns, row = df.columns, (1 << 33) - 1
        self.rows = stored(df.orderBy(*[F.col(c).asc_nulls_first() for c in order])
                           .select("*", F.shiftright(number, 33).alias("__range"), number.bitwiseAND(F.lit(row)).alias("__at")), "pages")
        self.directory, before = [], 0
        for part, count in self.rows.groupBy("__range").count().orderBy("__range").collect():  # a row per task
            self.directory.append((part, before, count))
            before += count

    def page(self, n: int, offset: int) -> DataFrame:
        """Rows ``offset + 1`` to ``offset + n``, fewer at the end."""
        wanted = F.lit(False)
        for part, before, count in self.directory:
            first, last = max(offset - before, 0), min(offset + n - before, count) - 1
            if first <= last:
                wanted |= (F.col("__range") == part) & F.col("__at").between(first, last)
        return self.rows.where(wanted).orderBy("__range", "__at").select(*self.columns)


def limit_page(df: DataFrame, order: Sequence[str], n: int, offset: int) -> DataFrame:
    """One page of :class:`Pages`; keep a ``Pages`` to read several."""
    return Pages(df, order).page(n, offset)


def top_values(df: DataFrame, column: str, k: int = 15, rank_col: str = "rank",
               count_col: str = "n") -> DataFrame:
    """The ``k`` most frequent non-NULL values, ranked by count then value."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias(count_col))
    top = counts.orderBy(F.col(count_col).desc(), F.col(column).asc()).limit(k)
    w = Window.orderBy(F.col(count_col).desc(), F.col(column).asc())
    return top.select(F.row_number().over(w).alias(rank_col), column, count_col)
