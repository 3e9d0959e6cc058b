"""Person master: numbering of records per document, scrubbing and ages."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import functions as F

from medlake.operators.groups import number_within_groups
from medlake.plans import persons


def _is_last(d: dt.date) -> bool:
    return d.day == calendar.monthrange(d.year, d.month)[1]


def _age(b: dt.date, a: dt.date) -> tuple[int, int, int]:
    m = (a.year - b.year) * 12 + a.month - b.month
    if a.day < b.day and not (_is_last(a) and _is_last(b)):
        m -= 1
    if _anniversary(b, m) > a:
        m -= 1
    return m // 12, m % 12, (a - _anniversary(b, m)).days


def _anniversary(b: dt.date, m: int) -> dt.date:
    y, mo = divmod(b.month - 1 + m, 12)
    y, mo = b.year + y, mo + 1
    last = calendar.monthrange(y, mo)[1]
    return dt.date(y, mo, last if _is_last(b) else min(b.day, last))


def test_number_within_groups_matches_row_number(spark):
    # Made-up rows: one document holds most records, NULL keys and NULL dates occur.
    rows = []
    for i in range(3000):
        doc = "HOT" if i % 4 else (None if i % 20 == 0 else f"D{i % 37}")
        day = None if i % 13 == 0 else dt.date(2020, 1, 1) + dt.timedelta(days=i % 90)
        rows.append((i, doc, day))
    df = spark.createDataFrame(rows, "id long, doc string, day date").repartition(7)
    got = {r["id"]: r["row_num"] for r in number_within_groups(
        df, ["doc"], [F.col("day").desc_nulls_first(), F.col("id").asc()]).collect()}
    groups: dict = {}
    for i, doc, day in rows:
        groups.setdefault(doc, []).append((day is not None, -(day.toordinal() if day else 0), i))
    want = {}
    for members in groups.values():
        for n, (_, _, i) in enumerate(sorted(members), start=1):
            want[i] = n
    assert got == want


def test_rank_person_records_newest_first(spark):
    # Made-up person records.
    rows = [(1, "1", "100", "01/02/2020"), (2, "1", "100", "15/06/2021"), (3, "1", "100", None),
            (4, "1", "100", "not a date"), (5, "2", "100", "01/01/2019"), (6, None, None, "01/01/2019"),
            (7, None, None, "02/01/2019")]
    df = spark.createDataFrame(rows, "persecnum long, pertipdocidencod string, "
                                     "perdocidennum string, perinsfec string")
    got = {r["persecnum"]: r["row_num"] for r in persons.rank_person_records(df).collect()}
    assert got == {3: 1, 4: 2, 2: 3, 1: 4, 5: 1, 7: 1, 6: 2}


def test_stage_persons_scrubs_text_only(spark):
    # Made-up names with a NUL and a replacement character.
    df = spark.createDataFrame([(1, "ANA\u0000 PEREZ", 30), (2, "LUIS�", None), (3, None, 5)],
                               "persecnum long, pernombre string, anio_edad int")
    got = sorted(tuple(r) for r in persons.stage_persons(df).collect())
    assert got == [(1, "ANA PEREZ", 30), (2, "LUIS", None), (3, None, 5)]


def test_age_at_matches_calendar_rule(spark):
    pairs = [(dt.date(2000, 1, 31), dt.date(2024, 2, 29)), (dt.date(2000, 3, 15), dt.date(2024, 3, 14)),
             (dt.date(2024, 2, 29), dt.date(2025, 2, 28)), (dt.date(1990, 12, 31), dt.date(2025, 6, 30)),
             (dt.date(2010, 5, 20), dt.date(2010, 5, 20)), (dt.date(1999, 8, 30), dt.date(2024, 2, 29)),
             (dt.date(2023, 2, 28), dt.date(2023, 3, 30))]
    for k in range(400):
        b = dt.date(1950, 1, 1) + dt.timedelta(days=k * 97)
        pairs.append((b, b + dt.timedelta(days=k * 53 + 11)))
    df = spark.createDataFrame([(i, b, a) for i, (b, a) in enumerate(pairs)] + [(-1, None, None)],
                               "id int, birth date, at date")
    got = {r["id"]: (r["edad_anios"], r["edad_meses"], r["edad_dias"])
           for r in persons.age_at(df, "birth", "at").collect()}
    assert got[0] == (24, 1, 0) and got[1] == (23, 11, 28) and got[6] == (0, 0, 30)
    assert got[-1] == (None, None, None)
    for i, (b, a) in enumerate(pairs):
        assert got[i] == _age(b, a), (b, a)
