"""Text cleaning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from medlake.functions.codes import col_of


def scrub_text(c: str | Column) -> Column:
    """Remove NUL characters, invalid UTF-8 sequences and U+FFFD; nothing else changes."""
    valid = F.make_valid_utf8(col_of(c))
    return F.regexp_replace(valid, "[\\x{0000}\\x{FFFD}]", "")


def clean_free_text(c: str | Column, n: int = 4000) -> Column:
    """Cut to ``n`` characters, trim blanks, drop LF and CR, in that order; empty is NULL."""
    cleaned = F.translate(F.trim(F.substring(col_of(c), 1, n)), "\n\r", "")
    return F.when(cleaned != "", cleaned)


def pad_code(c: str | Column, width: int = 6, fill: str = "0") -> Column:
    """Trim and left-pad to ``width``; longer values are kept whole, never cut."""
    t = F.trim(col_of(c))
    return F.when(F.length(t) < width, F.lpad(t, width, fill)).otherwise(t)


def concat_fields(cols: Sequence[str | Column], sep: str) -> Column:
    """Join parts with ``sep``; a NULL part is empty but its separator stays."""
    return F.concat_ws(sep, *[F.coalesce(col_of(c), F.lit("")) for c in cols])
