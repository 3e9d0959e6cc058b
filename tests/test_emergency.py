"""Emergency jobs against their SQL statements, and the sequence-order rule."""

from __future__ import annotations

import pytest

from medlake import jobs
from medlake.plans import emergency

SQL_JOBS = ["emergency_attentions", "emergency_attentions_all_periods", "emergency_stays",
            "emergency_stays_any_diagnosis", "last_primary_diagnosis", "first_attention",
            "parse_admission_times", "admissions_with_diagnosis", "admissions_without_diagnosis",
            "emergency_units_by_year", "stage_inpatient_diagnoses"]


ATT = ("ateemeoricenasicod string, ateemecenasicod string, ateemeactmednum long, "
       "ateemesecnum string, diagcod string, ateemediagord string")


def test_sequence_ten_beats_nine(spark):
    lines = spark.createDataFrame(
        [("1", "004", 7, "9", "B00", "1"), ("1", "004", 7, "10", "A00", "1"),
         ("1", "004", 8, "2", None, "1"), ("1", "004", 8, "2", "C00", "1"),
         ("1", "004", 9, "x", "D00", "1")], ATT)
    got = {r["ateemeactmednum"]: r["cod_diag_emer"]
           for r in emergency._last_diagnosis(lines).collect()}
    # '10' is the later attention; equal sequences prefer a code to NULL; non-numbers are ignored.
    assert got == {7: "A00", 8: "C00"}


def test_stay_text_and_range(spark):
    cols = ("admemeoricenasicod string, admemecenasicod string, admemeactmednum long, "
            "admemearehoscod string, admemeemecod string, admemetopemecod string, "
            "admemeadmfec string, admemeadmhor string, admemealtadmfec string, "
            "admemealtadmhor string, actmedtipopacicod string, actmedarehoscod string, "
            "actmedservhoscod string, tipoparecod string, anio string, periodo string")
    adm = spark.createDataFrame([
        ("1", "004", 1, "02", "E", "01", "01-03-2024", "10:00:00", "01-03-2024", "15:30:00",
         "1", "02", "S", "1", "2024", "202403"),
        ("1", "004", 2, "02", "E", "01", "01-03-2024", "10:00:00", "02-03-2024", "10:00:00",
         "1", "02", "S", "1", "2024", "202403"),
        ("1", "004", 3, "02", "E", "01", "01-03-2024", "10:00:00", None, None,
         "1", "02", "S", "1", "2024", "202403"),
    ], cols)
    att = spark.createDataFrame([("1", "004", n, "1", "2024", "202403") for n in (1, 2, 3)],
                                "ateemeoricenasicod string, ateemecenasicod string, "
                                "ateemeactmednum long, ateemesecnum string, anio string, periodo string")
    dx = spark.createDataFrame([("1", "004", n, "1", "J00", "1") for n in (1, 2, 3)], ATT)
    xw = spark.createDataFrame([("004", "01", "E", "01")],
                               "cod_centro string, cod_topico string, cod_emergencia string, "
                               "cod_estandar string")
    got = {r["acto_med"]: (r["estancia_horas"], r["rango_estancia"])
           for r in emergency.emergency_stays(adm, att, dx, xw).collect()}
    assert got == {1: ("5:30", 2), 2: ("24:00", 1), 3: (None, 2)}
    draft = {r["acto_med"]: (r["estancia_horas"], r["rango_estancia"])
             for r in emergency.emergency_stays_any_diagnosis(adm, att, dx, xw).collect()}
    assert draft == {1: ("000005:30", 2), 2: ("000024:00", 2), 3: (None, 1)}
