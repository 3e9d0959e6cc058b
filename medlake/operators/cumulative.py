"""Running totals over a global order, without one task holding every row.

A window ordered over the whole table runs in a single task.  Here the
order column is cut into contiguous ranges at approximate quantiles (a
fixed list of bounds, so every use of the ranges agrees); each range gets
the exact total of the ranges before it from a small aggregate, and a
window inside the range adds its own running sum.  The result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows per range the split aims at.
ROWS_PER_RANGE = 200_000
#: Upper bound on the number of ranges (the offsets table stays this small).
MAX_RANGES = 4096


def running_sums(df: DataFrame, order_col: str, values: Sequence[str],
                 descending: bool = False, prefix: str = "cum_") -> DataFrame:
    """Add ``prefix + v``: the sum of ``v`` over rows up to and including each row.

    ``order_col`` must be numeric, non-NULL and unique (aggregate by it
    first); ``descending`` runs from the largest value down.
    """
    key = F.col(order_col).cast("double")
    keyed = df.withColumn("__key", -key if descending else key)
    n = keyed.count()
    ranges = max(1, min(MAX_RANGES, -(-n // ROWS_PER_RANGE)))
    if ranges > 1:
        probs = [i / ranges for i in range(1, ranges)]
        bounds = sorted(set(keyed.approxQuantile("__key", probs, 1.0 / (4 * ranges))))
        splits = [float("-inf")] + bounds + [float("inf")]
        keyed = Bucketizer(splits=splits, inputCol="__key", outputCol="__range").transform(keyed)
    else:
        keyed = keyed.withColumn("__range", F.lit(0.0))
    totals = keyed.groupBy("__range").agg(*[F.sum(v).alias(f"__t_{v}") for v in values])
    # At most MAX_RANGES rows: the exclusive prefix over ranges is tiny.
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__range", *[F.coalesce(F.sum(f"__t_{v}").over(before), F.lit(0))
                                         .alias(f"__o_{v}") for v in values])
    inside = (Window.partitionBy("__range").orderBy("__key")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = keyed.join(F.broadcast(offsets), "__range", "left")
    return joined.select(*df.columns, *[(F.col(f"__o_{v}") + F.sum(v).over(inside))
                                        .alias(f"{prefix}{v}") for v in values])
