"""Groupings that stay correct and balanced when one key holds many rows.

Spark windows put a whole partition-by group into one task.  The operators
here avoid that: per-group facts (size, first row, best row) are computed
with aggregates, which combine partially on the map side before the
shuffle, and are joined back.  AQE splits a skewed side of the join back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medlake.operators.joins import null_safe_join


#: Rows that one task is given where it has to hold them all.
ROWS_PER_TASK = 250_000


def order_struct(order: Sequence[str | Column], descending: bool = False) -> Column:
    """A struct whose natural order is ``order`` ascending NULLS LAST.

    With ``descending`` the same struct is meant to be maximised, which gives
    ``order`` descending NULLS FIRST.  Each value is preceded by its NULL
    flag, so NULLs sort after (or, maximised, before) every value.
    """
    fields = []
    for i, c in enumerate(order):
        c = F.col(c) if isinstance(c, str) else c
        fields += [c.isNull().alias(f"n{i}"), c.alias(f"v{i}")]
    return F.struct(*fields)


def group_size_and_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                         descending: bool = False, size_col: str = "group_size",
                         first_col: str = "is_first") -> DataFrame:
    """Add the size of each row's group and whether the row comes first in it.

    Groups compare keys with NULL equal to NULL.  ``order`` must be a total
    order within a group (end it with a unique row id); ascending NULLS LAST,
    or descending NULLS FIRST with ``descending``.  This is
    ``count(*) over (partition by keys)`` and ``row_number() ... = 1``
    without a window: both come from one partial aggregate joined back.
    """
    rank = order_struct(order, descending)
    pick = F.max if descending else F.min
    stats = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(size_col), pick(rank).alias("__best"))
    # ranked after the join, so that rows are not shuffled with a second copy of their columns
    joined = null_safe_join(df, stats, list(keys))
    return joined.withColumn(first_col, rank.eqNullSafe(F.col("__best"))).drop("__best")


def best_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                 columns: Sequence[str], largest: bool = False) -> DataFrame:
    """One row per key: ``columns`` of the row that comes first by ``order``.

    Ascending NULLS LAST (or with ``largest``, the row with the greatest
    order, NULLs counting as smallest).  ``max_by``/``min_by`` semantics, as
    one partially aggregated struct.
    """
    fields = []
    for i, c in enumerate(order):
        c = F.col(c) if isinstance(c, str) else c
        null_flag = c.isNotNull() if largest else c.isNull()
        fields += [null_flag.alias(f"n{i}"), c.alias(f"v{i}")]
    payload = F.struct(*[F.col(c).alias(c) for c in columns])
    best = F.struct(*fields, payload.alias("row"))
    pick = F.max if largest else F.min
    out = df.groupBy(*keys).agg(pick(best).alias("__best"))
    return out.select(*keys, *[F.col(f"__best.row.{c}").alias(c) for c in columns
                               if c not in keys])


def count_per_key(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per key, NULL keys forming their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def deal_rows(df: DataFrame, rows_each: int = ROWS_PER_TASK) -> DataFrame:
    """The rows dealt out by their content to tasks of about ``rows_each`` rows, equal rows to the same task.

    File sizes say little about the rows of a task: a row of short codes takes a few
    bytes in a file and a hundred times as much in memory.  ``df`` is counted first;
    up to ``rows_each`` rows stay as they are.
    """
    rows = df.count()
    if rows <= rows_each:
        return df
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // rows_each))
    return df.repartition(tasks, *df.columns)


def number_copies(df: DataFrame, chunk: int = 100_000, occurrence: str = "occurrence") -> DataFrame:
    """Number the copies of each distinct row 1, 2, ... independently of row order.

    Rows are counted per distinct value, and each distinct row is expanded
    back to its copies.  A row with more than ``chunk`` copies is first cut
    into chunks that are spread over tasks, so no task generates a hot group
    alone.  Rows are dealt out before they are counted (:func:`deal_rows`):
    a task would otherwise hold every distinct row of the files it reads.
    """
    cols = df.columns
    counted = deal_rows(df).groupBy(*cols).agg(F.count(F.lit(1)).alias("__m"))
    pieces = counted.withColumn(
        "__c", F.explode(F.sequence(F.lit(0).cast("long"),
                                    F.floor((F.col("__m") - 1) / chunk).cast("long"))))
    hot = pieces.where(F.col("__m") > chunk).repartition("__c", *cols)
    cold = pieces.where(F.col("__m") <= chunk)
    both = cold.unionByName(hot)
    first = F.col("__c") * chunk + 1
    last = F.least(F.col("__m"), (F.col("__c") + 1) * chunk)
    return (both.withColumn(occurrence, F.explode(F.sequence(first, last)))
                .drop("__m", "__c"))


def smallest_per_group(df: DataFrame, group: str, key: str, k: DataFrame,
                       tiebreak: Sequence[str], flag: str = "selected") -> DataFrame:
    """Flag, per group, the ``k`` rows with the smallest ``key``.

    ``key`` should be a uniform 64-bit hash; ``tiebreak`` columns must make
    the order total.  ``k`` has columns ``(group, k)``.  The threshold is
    found on a 65,536-bucket histogram per group (an aggregate); only the
    rows of the single bucket that holds the threshold are ranked, with a
    window over that bucket alone.  Exact, and no group is ever held in one
    task.
    """
    bucket = (F.shiftright(F.col(key), 48) + 32768).cast("int")
    tagged = df.withColumn("__b", bucket)
    hist = tagged.groupBy(group, "__b").agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy(group).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("__before", F.coalesce(F.sum("__n").over(w), F.lit(0)))
    hist = hist.join(k.select(F.col(group), F.col("k").alias("__k")), group, "inner")
    bounds = (hist.where((F.col("__before") < F.col("__k")) &
                         (F.col("__before") + F.col("__n") >= F.col("__k")))
                  .select(group, F.col("__b").alias("__bb"),
                          (F.col("__k") - F.col("__before")).alias("__r")))
    totals = hist.groupBy(group).agg(F.sum("__n").alias("__total"), F.first("__k").alias("__k"))
    edges = totals.join(bounds, group, "left")
    # one small row per group: a shuffle by so few values would fill as few tasks
    marked = tagged.join(F.broadcast(edges), group, "left")
    in_bucket = F.col("__b") == F.col("__bb")
    ranked_part = marked.where(in_bucket)
    rw = Window.partitionBy(group).orderBy(F.col(key), *[F.col(c).asc_nulls_first() for c in tiebreak])
    ranked_part = ranked_part.withColumn(flag, F.row_number().over(rw) <= F.col("__r"))
    rest = marked.where(~in_bucket | F.col("__bb").isNull()).withColumn(
        flag,
        F.coalesce(F.when(F.col("__bb").isNull(), F.col("__k") >= F.col("__total"))
                    .otherwise(F.col("__b") < F.col("__bb")), F.lit(False)))
    return (rest.unionByName(ranked_part)
                .drop("__b", "__bb", "__r", "__total", "__k"))


def number_within_groups(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                         name: str = "row_num") -> DataFrame:
    """``row_number() over (partition by keys order by order)`` that splits large groups.

    A window would sort each group inside one task.  Here the rows are sorted
    globally by ``keys`` then ``order`` (a range shuffle, which cuts a large
    group over several tasks), each row gets its position in that order from
    per-task row counts (one small row per task), and a row's number is its
    position minus the first position of its group (an aggregate).  Groups
    compare keys with NULL equal to NULL and sort NULL keys first.  ``order``
    holds sort expressions such as ``F.col("d").desc_nulls_first()`` and
    must end with a unique column so the numbering is reproducible.  The
    sorted rows are checkpointed to the shared checkpoint folder, so a lost
    task recomputes the same positions.
    """
    from medlake.session import shared_dir
    shared_dir(df.sparkSession)
    sort_keys = [F.col(k).asc_nulls_first() for k in keys]
    tagged = (df.orderBy(*sort_keys, *order)
                .select("*", F.spark_partition_id().alias("__p"),
                        F.monotonically_increasing_id().alias("__m"))
                .checkpoint())
    counts = tagged.groupBy("__p").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__p", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__o"))
    local = F.col("__m") - F.shiftleft(F.col("__p").cast("long"), 33)
    placed = (tagged.join(F.broadcast(offsets), "__p")
                    .withColumn("__i", F.col("__o") + local)
                    .drop("__p", "__m", "__o"))
    firsts = placed.groupBy(*keys).agg(F.min("__i").alias("__f"))
    numbered = null_safe_join(placed, firsts, list(keys))
    return (numbered.withColumn(name, (F.col("__i") - F.col("__f") + 1).cast("int"))
                    .drop("__i", "__f"))
