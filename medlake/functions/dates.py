"""Dates, times and durations.

Timestamps without time zone are built from their parts, so no rule depends
on the session time zone.  Unparseable text gives NULL rather than an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from medlake.functions.codes import col_of

_TIME = r"^([0-9]{1,2}):([0-9]{2}):([0-9]{2})$"


def parse_dmy(text: str | Column) -> Column:
    """``dd-MM-yyyy`` text to a date; NULL when it does not parse."""
    return F.try_to_date(col_of(text), "dd-MM-yyyy")


def time_seconds(text: str | Column) -> Column:
    """``HH:mm:ss`` text to seconds after midnight; NULL when invalid."""
    t = F.trim(col_of(text))
    h = F.regexp_extract(t, _TIME, 1)
    m = F.regexp_extract(t, _TIME, 2)
    s = F.regexp_extract(t, _TIME, 3)
    ok = t.rlike(_TIME)
    secs = h.cast("int") * 3600 + m.cast("int") * 60 + s.cast("int")
    valid = ok & (h.cast("int") < 24) & (m.cast("int") < 60) & (s.cast("int") < 60)
    return F.when(valid, secs)


def combine_date_time(day: str | Column, seconds: str | Column) -> Column:
    """A date plus seconds after midnight as a timestamp without time zone."""
    d = col_of(day)
    s = col_of(seconds)
    return F.try_make_timestamp_ntz(
        F.year(d), F.month(d), F.dayofmonth(d),
        F.floor(s / 3600).cast("int"), F.floor((s % 3600) / 60).cast("int"),
        (s % 60).cast("decimal(8,6)"))


def parse_dmy_hms(date_text: str | Column, time_text: str | Column,
                  default_midnight: bool = False) -> Column:
    """Date text plus time text to a timestamp; NULL if either part is missing.

    With ``default_midnight`` a missing time counts as 00:00:00.
    """
    secs = time_seconds(time_text)
    if default_midnight:
        secs = F.coalesce(secs, F.lit(0))
    return combine_date_time(parse_dmy(date_text), secs)


def seconds_of_day(ts: str | Column) -> Column:
    """Seconds after midnight of a timestamp (its date is ignored)."""
    t = col_of(ts)
    return F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def shift_hours(start: str | Column, end: str | Column) -> Column:
    """Hours from the start's time of day to the end's, across midnight.

    An end earlier than the start adds 24 hours (22:00 to 06:00 is 8);
    equal times give 0.  Not rounded.
    """
    diff = seconds_of_day(end) - seconds_of_day(start)
    return (F.pmod(diff, F.lit(86400)) / F.lit(3600.0)).cast("double")


def elapsed_seconds(start: str | Column, end: str | Column) -> Column:
    """Signed whole seconds from ``start`` to ``end``."""
    return F.timestamp_diff("SECOND", col_of(start), col_of(end))


def hours_minutes_text(seconds: str | Column) -> Column:
    """Unpadded hours, a colon and two-digit minutes (``'5:30'``, ``'24:00'``)."""
    s = col_of(seconds)
    return F.concat(F.floor(s / 3600).cast("string"), F.lit(":"),
                    F.lpad(F.floor((s % 3600) / 60).cast("string"), 2, "0"))


def format_day(d: str | Column) -> Column:
    """``dd/MM/yyyy``."""
    return F.date_format(col_of(d), "dd/MM/yyyy")


def format_hour_minute(ts: str | Column) -> Column:
    """``HH:mm`` on a 24-hour clock."""
    return F.date_format(col_of(ts), "HH:mm")


def period_of(d: str | Column) -> tuple[Column, Column]:
    """``anio`` (``yyyy``) and ``periodo`` (``yyyyMM``) of a date."""
    d = col_of(d)
    return F.date_format(d, "yyyy"), F.date_format(d, "yyyyMM")


def age_parts(birth: str | Column, at: str | Column) -> tuple[Column, Column, Column]:
    """Completed years, remaining months and remaining days from ``birth`` to ``at``.

    Months are counted as ``floor(months_between(at, birth))``; a birth on
    a month's last day stays on the last day when months are added (the
    last of February plus one month is the last of March).  When that
    month-end anniversary still lies after ``at``, the month is not yet
    completed and one month less is counted, so days are never negative.
    Years are ``months / 12``, months ``months % 12`` and days the days
    from the last completed monthly anniversary to ``at``.
    """
    b = F.to_date(col_of(birth))
    a = F.to_date(col_of(at))
    month_end = b == F.last_day(b)

    def anniversary(m: Column) -> Column:
        moved = F.add_months(b, m.cast("int"))
        return F.when(month_end, F.last_day(moved)).otherwise(moved)

    m0 = F.floor(F.months_between(a, b, False))
    m = F.when(anniversary(m0) > a, m0 - 1).otherwise(m0)
    return (F.floor(m / 12).cast("int"), F.pmod(m, F.lit(12)).cast("int"),
            F.datediff(a, anniversary(m)))
