"""Integrity checks, schema conformance, patient contacts and pseudonyms."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from medlake import jobs
from medlake.plans import privacy, quality
from medlake.plans.sql import job_sql
from tests.compare import assert_same, duck
from tests.conftest import data_dir

SQL_JOBS = ["check_unique", "check_foreign_keys", "conform_schema", "unmapped_codes",
            "patient_contacts", "first_seen_dates"]

#: Made-up key for these tests; not a real secret.
KEY = "fixture-key"


@pytest.mark.parametrize("name", SQL_JOBS)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    assert_same(getattr(jobs, name)(spark, folder), duck(folder), job_sql(name))


def test_pseudonym_known_answer_and_round_trip(spark):
    df = spark.createDataFrame([("12345678",), ("",), (None,), ("ñandú-99",)], "v string")
    out = df.select("v", privacy.encrypt_text("v", KEY).alias("p"))
    rows = {r["v"]: r["p"] for r in out.collect()}
    assert rows["12345678"] == "568c4fd66da61f7cd855b5dbeb2da38c"
    assert rows[None] is None and len(rows[""]) == 32
    back = privacy.reidentify(out.select(F.col("p").alias("doc")), "doc", KEY)
    got = [("~" if r["doc_original"] is None else r["doc_original"], r["error"])
           for r in back.collect()]
    assert sorted(got) == \
        sorted([("12345678", False), ("", False), ("~", False), ("ñandú-99", False)])


def test_plans_do_not_show_the_key(spark, capsys):
    df = spark.createDataFrame([("12345678",)], "doc string")
    hidden = privacy.pseudonymize(df, ["doc"], KEY)
    for shown in (hidden, privacy.reidentify(hidden, "doc", KEY)):
        shown.explain("extended")
        plan = capsys.readouterr().out
        assert "redacted" in plan
        assert KEY.encode().hex() not in plan.lower() and KEY not in plan


def test_reidentify_flags_bad_values(spark):
    df = spark.createDataFrame([("not-hex",), ("00",), ("568c4fd66da61f7cd855b5dbeb2da38c",)], "doc string")
    got = {r["doc"]: (r["doc_original"], r["error"])
           for r in privacy.reidentify(df, "doc", "another-key").collect()}
    assert got["not-hex"] == (None, True) and got["00"] == (None, True)
    assert got["568c4fd66da61f7cd855b5dbeb2da38c"][1] is True or \
        got["568c4fd66da61f7cd855b5dbeb2da38c"][0] != "12345678"


def test_pseudonyms_join_across_tables(spark):
    folder = data_dir("sf0.01")
    t = jobs.Tables(spark, folder)
    out = privacy.pseudonymize_tables({"appointments": t.appointments, "visits": t.visits}, KEY)
    plain = t.appointments.join(t.visits, "doc_paciente").count()
    masked = out["appointments"].join(out["visits"], "doc_paciente").count()
    assert plain == masked
    pseud = jobs.pseudonymize_identifiers(spark, folder, KEY)
    assert pseud.count() == t.appointments.count()
    assert pseud.columns == t.appointments.columns


def test_conform_aligns_without_changing_rows(spark):
    visits = jobs.Tables(spark, data_dir("odd")).visits
    aligned, _ = quality.conform(visits, jobs.visit_schema(visits))
    assert aligned.columns == visits.columns + ["cod_cond_trab"]
    assert aligned.drop("cod_cond_trab").exceptAll(visits).count() == 0
    assert aligned.count() == visits.count()
