"""Decoding, banding and classifying codes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from medlake import codes as C


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode(c: str | Column, mapping: Mapping[str, str]) -> Column:
    """Map codes to labels by exact text; anything else (NULL, empty, unknown) is NULL."""
    expr = None
    c = col_of(c)
    for code, label in mapping.items():
        expr = F.when(c == F.lit(code), F.lit(label)) if expr is None \
            else expr.when(c == F.lit(code), F.lit(label))
    return expr if expr is not None else F.lit(None).cast("string")


def band(c: str | Column, edges: Sequence[tuple[int | None, int | None, str]],
         null_label: str | None = None, default: str | None = None) -> Column:
    """Searched CASE over inclusive ranges ``(low, high, label)``; None is open-ended."""
    c = col_of(c)
    expr = F.when(c.isNull(), F.lit(null_label))
    for low, high, label in edges:
        test = F.lit(True)
        if low is not None:
            test = test & (c >= low)
        if high is not None:
            test = test & (c <= high)
        expr = expr.when(test, F.lit(label))
    return expr.otherwise(F.lit(default))


#: Days-waited bands: under 7 (negatives too), 7-10, 11-30, 31-60, 61-90,
#: 91-120, 121-150, over 150.
WAIT_BANDS = (
    (None, 6, "1"), (7, 10, "2"), (11, 30, "3"), (31, 60, "4"),
    (61, 90, "5"), (91, 120, "6"), (121, 150, "7"), (151, None, "8"),
)

#: Age bands: up to 10, 11-20, then by decades to 81-90, over 90.
AGE_BANDS = (
    (None, 10, "1"), (11, 20, "2"), (21, 30, "3"), (31, 40, "4"), (41, 50, "5"),
    (51, 60, "6"), (61, 70, "7"), (71, 80, "8"), (81, 90, "9"), (91, None, "10"),
)


def wait_band(days: str | Column) -> Column:
    """``dif_clasificado``: the days-waited band, ``'0'`` when unknown."""
    return band(days, WAIT_BANDS, null_label="0")


def age_band(age: str | Column) -> Column:
    """``edad_clasificado``: the age band, ``'0'`` when unknown."""
    return band(age, AGE_BANDS, null_label="0")


def life_stage(age: str | Column, stages=C.LIFE_STAGES) -> Column:
    """Life stage of an age; NULL for a NULL, negative or implausible age."""
    age = col_of(age)
    expr = None
    for label, low, high in stages:
        test = (age >= low) & (age <= high)
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return expr


def starts_with_any(c: str | Column, prefixes: Sequence[str]) -> Column:
    """Case-sensitive literal prefix test joined by OR (no pattern characters)."""
    c = col_of(c)
    test = None
    for p in prefixes:
        t = c.startswith(p)
        test = t if test is None else (test | t)
    return test


def is_noshow_code(c: str | Column) -> Column:
    """Diagnosis recording a no-show: starts with ``Z75.`` or ``Z53.`` exactly."""
    return starts_with_any(c, C.NOSHOW_PREFIXES)


def in_codes(c: str | Column, include: Sequence[str] = (), exclude: Sequence[str] = ()) -> Column:
    """``IN`` and ``NOT IN`` lists on exact text; a NULL code fails both."""
    c = col_of(c)
    test = c.isNotNull()
    if include:
        test = test & c.isin(list(include))
    if exclude:
        test = test & ~c.isin(list(exclude))
    return test
