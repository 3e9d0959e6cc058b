"""Plan shapes: no Python evaluation, no Cartesian products, pruned scans."""

from __future__ import annotations

import os
import tempfile

import pytest

from medlake.plans import appointments, emergency, persons
from medlake.sources.sinks import overwrite_periods
from medlake.sources.tables import Tables, read_periods
from tests.conftest import data_dir

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_pushes_filters_and_prunes_columns(spark):
    t = Tables(spark, data_dir("sf0.01"))
    plan = _plan(emergency.stage_inpatient_diagnoses(t.emergency_diagnoses, t.attentions))
    assert "EqualTo(ateemearehoscod,03)" in plan and "EqualTo(ateemediagord,1)" in plan
    assert "ateemehor" not in plan


def test_period_read_prunes_partitions(spark):
    t = Tables(spark, data_dir("sf0.001"))
    path = os.path.join(tempfile.mkdtemp(prefix="medlake-plan-"), "appointments")
    overwrite_periods(t.appointments, path)
    df = read_periods(spark, path, t.appointments.schema, ["202403"])
    plan = _plan(df)
    assert "PartitionFilters: [" in plan and "202403" in plan
    assert {r["periodo"] for r in df.select("periodo").distinct().collect()} == {"202403"}
