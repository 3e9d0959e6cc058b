"""Joins.

Every table-to-table join is an equi-join without a broadcast hint, so Spark
chooses by size in bytes: a dimension below ``spark.sql.autoBroadcastJoinThreshold``
goes to every executor, judged by its files before the job and by its measured size
while it runs.  A larger one is shuffled; a filtered one then prunes the fact through a
Bloom filter first, and skewed keys are split.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_join(fact: DataFrame, dim: DataFrame, on: Sequence[str] | Column, how: str = "left") -> DataFrame:
    """Join a fact to a dimension, keeping unmatched fact rows."""
    return fact.join(dim, on, how)


def pair_keys(left: DataFrame, right: DataFrame,
              pairs: Sequence[tuple[str, str]]) -> Column:
    """Equality of key pairs ``(left column, right column)``; NULL matches nothing."""
    test = None
    for lc, rc in pairs:
        t = left[lc] == right[rc]
        test = t if test is None else test & t
    return test


def lookup_spread(df: DataFrame, dim: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Left join on key pairs for rows of which many may lack a key.

    A NULL matches nothing, but a shuffle by the keys would still send all rows without
    them to one task.  Such rows get a hash of their content as one more key; helper
    columns (``__...``) are left out of it, so that unused ones need not be shuffled.
    """
    left, right = pairs[0]
    lacking = reduce(or_, [df[lc].isNull() for lc, _ in pairs])
    content = F.xxhash64(*[df[c] for c in df.columns if not c.startswith("__")])
    dealt = F.struct(df[left].alias("key"), F.when(lacking, content).alias("content"))
    found = F.struct(dim[right].alias("key"), F.lit(None).cast("long").alias("content"))
    return df.join(dim, pair_keys(df, dim, pairs) & (dealt == found), "left")


def apply_crosswalk(fact: DataFrame, crosswalk: DataFrame,
                    pairs: Sequence[tuple[str, str]], columns: Sequence[str]) -> DataFrame:
    """Map local codes to standard codes.

    Left join on exact text (no trimming or case change); unmapped rows are
    kept with NULL codes and a key mapped twice yields two rows.
    """
    right_cols = [rc for _, rc in pairs]
    xw = crosswalk.select(*[F.col(rc).cast("string").alias(f"__xw_{rc}") for rc in right_cols],
                          *[F.col(c) for c in columns])
    test = None
    for lc, rc in pairs:
        t = fact[lc].cast("string") == xw[f"__xw_{rc}"]
        test = t if test is None else test & t
    return fact.join(xw, test, "left").drop(*[f"__xw_{rc}" for rc in right_cols])


def join_primary_detail(head: DataFrame, detail: DataFrame,
                        pairs: Sequence[tuple[str, str]], detail_test: Column,
                        columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Left join to the detail rows that pass ``detail_test`` (for example ordinal 1).

    The test belongs to the join condition, so heads without a passing
    detail are kept with NULLs; filtering the detail first expresses that
    and lets the filter reach the detail's scan.
    """
    keep = [F.col(rc).alias(f"__d_{rc}") for _, rc in pairs] + \
           [F.col(src).alias(dst) for src, dst in columns]
    d = detail.where(detail_test).select(*keep)
    test = None
    for lc, rc in pairs:
        t = head[lc] == d[f"__d_{rc}"]
        test = t if test is None else test & t
    return head.join(d, test, "left").drop(*[f"__d_{rc}" for _, rc in pairs])


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL equals NULL; keeps the left key columns."""
    renamed = right.select(*[F.col(c).alias(f"__ns_{c}") if c in keys else F.col(c)
                             for c in right.columns])
    test = None
    for k in keys:
        t = left[k].eqNullSafe(renamed[f"__ns_{k}"])
        test = t if test is None else test & t
    return left.join(renamed, test, how).drop(*[f"__ns_{k}" for k in keys])


def semi_join(df: DataFrame, other: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows of ``df`` with at least one match in ``other`` (each kept once)."""
    o = other.select(*[F.col(rc).alias(f"__s_{rc}") for _, rc in pairs])
    test = None
    for lc, rc in pairs:
        t = df[lc] == o[f"__s_{rc}"]
        test = t if test is None else test & t
    return df.join(o, test, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows of ``df`` without a match in ``other``; a NULL key part never matches."""
    o = other.select(*[F.col(rc).alias(f"__a_{rc}") for _, rc in pairs])
    test = None
    for lc, rc in pairs:
        t = df[lc] == o[f"__a_{rc}"]
        test = t if test is None else test & t
    return df.join(o, test, "left_anti")


def lookup_scalar(df: DataFrame, dim: DataFrame, pairs: Sequence[tuple[str, str]],
                  value: str, alias: str | None = None) -> DataFrame:
    """Add one value looked up in ``dim``: NULL on no match, an error on several.

    Exactly repeated dimension rows count as one.  The test is part of the plan: a row
    that meets a key with several different rows fails the query and names the key;
    such keys do no harm while nothing looks them up.
    """
    keys, name = [rc for _, rc in pairs], alias or value
    shown = F.concat_ws(", ", *[F.concat(F.lit(f"{k}="), F.coalesce(F.col(k).cast("string"), F.lit("NULL"))) for k in keys])
    kind = dim.schema[value].dataType
    found = dim.distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"), F.first(value).alias("__value")).select(
        *[F.col(k).alias(f"__l_{k}") for k in keys], "__n", "__value",
        F.concat(F.lit(f"lookup of {value} is ambiguous for "), shown).alias("__problem"))
    test = pair_keys(df, found, [(lc, f"__l_{rc}") for lc, rc in pairs])
    single = F.when(F.col("__n") > 1, F.raise_error(F.col("__problem")).cast(kind)).otherwise(F.col("__value"))
    return df.join(found, test, "left").select(*[df[c] for c in df.columns], single.alias(name))
