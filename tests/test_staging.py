"""Staging loads, registry lookups and text normalisation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from medlake import jobs
from medlake.functions import text
from medlake.operators.joins import lookup_spread
from medlake.plans.appointments import SHIFT_KEY
from medlake.plans.chains import join_appointment, join_shift
from medlake.plans.sql import job_sql
from tests.compare import assert_same, duck, largest_share
from tests.conftest import data_dir

SQL_JOBS = ["clean_free_text", "pad_codes", "scrub_text", "status_counts",
            "stage_noshow_appointments"]


@pytest.mark.parametrize("name", SQL_JOBS)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    assert_same(getattr(jobs, name)(spark, folder), duck(folder), job_sql(name))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_staging_keeps_one_row_per_source_row(spark, scale):
    folder = data_dir(scale)
    t = jobs.Tables(spark, folder)
    staged = jobs.stage_appointments(spark, folder)
    assert staged.count() == t.appointments.count()
    assert staged.select(t.appointments.columns).exceptAll(t.appointments).count() == 0
    assert staged.where("cod_tipdoc_paciente is not null and edad_anios is not null").count() > 0
    visits = jobs.stage_visits(spark, folder, "2024-03-10", "2024-04-02")
    months = {r[0] for r in visits.select("periodo").distinct().collect()}
    assert months <= {"202403", "202404"}
    want = t.visits.where((F.col("fecha_atencion") >= "2024-03-01") &
                          (F.col("fecha_atencion") < "2024-05-01")).count()
    assert visits.count() == want
    assert visits.where("cod_tipdoc_paciente is not null and edad_anios is not null").count() > 0
    lines = jobs.stage_emergency_encounters(spark, folder)
    assert lines.count() <= t.emergency_diagnoses.count()
    assert lines.where(F.col("periodo") != F.date_format("fecha_atencion", "yyyyMM")).count() == 0


def test_registrations_widen_each_once(spark):
    folder = data_dir("odd")
    staff = jobs.Tables(spark, folder).staff
    wide = jobs.widen_registrations(spark, folder)
    regs = set()
    for r in wide.collect():
        own = [(r[f"grupocupcod_{i}"], r[f"perasisprocolcod_{i}"]) for i in (1, 2, 3)][:r["registros"]]
        own += map(tuple, r["otros"])
        assert len(own) == r["registros"] and (not r["otros"] or r["registros"] > 3)
        regs.update((r["tipdocidenpercod"], r["perasisdocidennum"], *pair) for pair in own)
    want = {tuple(r) for r in staff.select("tipdocidenpercod", "perasisdocidennum", "grupocupcod",
                                           "perasisprocolcod").distinct().collect()}
    assert regs == want
    assert wide.count() == staff.select("tipdocidenpercod", "perasisdocidennum").distinct().count()


def test_text_rules(spark):
    # Made-up labels with NUL, a replacement character and line breaks.
    df = spark.createDataFrame([("a\x00b�c",), ("  x\ny\r  ",), ("   ",), (None,), ("Ñu é",)],
                               "v string")
    got = [tuple(r) for r in df.select(text.scrub_text("v"), text.clean_free_text("v", 4000),
                                        text.pad_code("v", 6)).collect()]
    assert got[0][0] == "abc"
    assert got[1][1] == "xy"
    assert got[2][1] is None and got[2][2] == "000000"
    assert got[3] == (None, None, None)
    assert got[4][0] == "Ñu é" and got[4][2] == "00Ñu é"


def test_stage_schedules_keeps_the_half_open_range(spark):
    import datetime as dt
    from medlake.plans.staging import stage_schedules
    # Made-up shift lines around the range bounds.
    days = [dt.date(2024, 1, 31), dt.date(2024, 2, 1), dt.date(2024, 2, 29), dt.date(2024, 3, 1), None]
    df = spark.createDataFrame([(i, d, "x", "y") for i, d in enumerate(days)],
                               "id int, properfec date, anio string, periodo string")
    got = sorted((r["id"], r["anio"], r["periodo"]) for r in
                 stage_schedules(df, "2024-02-01", "2024-03-01").collect())
    assert got == [(1, "2024", "202402"), (2, "2024", "202402")]


def test_rows_without_a_key_are_spread_and_find_nothing(spark, shuffled_joins):
    keys = F.when(F.col("id") % 10 == 0, F.col("id"))
    rows = spark.range(4000).select("id", keys.alias("__a"), F.lit("x").alias("__b"))
    dim = spark.createDataFrame([(10, "x", 1), (20, "y", 2), (None, "x", 3)], "a long, b string, found int")
    joined = lookup_spread(rows, dim, [("__a", "a"), ("__b", "b")])
    assert largest_share(joined) < 0.25
    assert joined.count() == 4000
    assert [tuple(r) for r in joined.where("found is not null").select("id", "found").collect()] == [(10, 1)]


def test_visits_without_an_appointment_are_spread(spark, shuffled_joins):
    t = jobs.Tables(spark, data_dir("sf0.01"))
    linked = join_appointment(t.visits, t.appointments.where("acto_med < 0"))
    assert largest_share(join_shift(linked, t.shifts, [f"__c_{c}" for c in SHIFT_KEY], looked_up=True)) < 0.25
