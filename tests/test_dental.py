"""Dental visit staging and fact on hand-built rows."""

from __future__ import annotations

import datetime as dt

from medlake.plans import dental
from tests.test_nonphysician import _appointments, _persons, _shifts


def _encounters(spark):
    # Made-up encounters: 7 attended, 8 not attended.
    return spark.createDataFrame(
        [("1", "004", 7, "1", "P1", "1", "2"), ("1", "004", 8, "0", "P2", "1", "1")],
        "cod_oricentro string, cod_centro string, acto_med long, actmedate string, "
        "doc_paciente string, cod_tipo_seguro string, cod_tipo_paciente string")


def _dental(spark):
    # Made-up dental records: two for encounter 7 (in April), one for encounter 8.
    at = dt.datetime(2024, 4, 2, 10, 15)
    return spark.createDataFrame(
        [("1", "004", 7, at, "D0150", "1", "1"), ("1", "004", 7, at, "D1110", "1", "1"),
         ("1", "004", 8, at, "D0150", "1", "1")],
        "cod_oricentro string, cod_centro string, acto_med long, fecha_hora_atencion timestamp_ntz, "
        "cod_cpms string, cod_tipo_consulta string, cod_result_atencion string")


def test_stage_needs_attended_encounter_and_dental_record(spark):
    staged = dental.stage_dental_visits(_appointments(spark), _encounters(spark), _dental(spark),
                                        _shifts(spark), _persons(spark))
    rows = staged.collect()
    assert sorted(r["cod_cpms"] for r in rows) == ["D0150", "D1110"]
    r = rows[0]
    assert (r["periodo"], r["fecha_atencion"], r["hora_aten"], r["fecha_cita"]) == (
        "202404", "02/04/2024", "10:15", "05/03/2024")
    assert (r["anio_edad"], r["meses"], r["turno"], r["total_horas"]) == (44, 2, "08:00-14:00", 6.0)
    assert (r["doc_paciente"], r["cod_tipo_paciente"], r["sexo"]) == ("P1", "2", "F")


def test_fact_adds_diagnosis_and_standard_codes(spark):
    staged = dental.stage_dental_visits(_appointments(spark), _encounters(spark), _dental(spark),
                                        _shifts(spark), _persons(spark))
    # Made-up diagnosis line and crosswalk rows (the key is mapped twice).
    diags = spark.createDataFrame([("1", "004", 7, "K02X", 1, "202404")],
                                  "atenamboricenasicod string, atenambcenasicod string, "
                                  "atenambnum long, diagcod string, atenambdiagord int, periodo string")
    xw = spark.createDataFrame(
        [("B1", "005", "E21", "01", "ODONTO", "011", "SUB", "01", "G", "001", "V"),
         ("B1", "005", "E21", "01", "ODONTO B", "011", "SUB", "01", "G", "001", "V")],
        "cod_actividad string, cod_subactividad string, cod_servicio string, "
        "cod_especialidad string, especialidad string, cod_subespecialidad string, "
        "subespecialidad string, cod_agrupador string, agrupador string, cod_variable string, "
        "variable string")
    got = sorted((r["cod_cpms"], r["diagcod"], r["especialidad"]) for r in
                 dental.dental_visits(staged, diags, xw).collect())
    assert got == [("D0150", "K02X", "ODONTO"), ("D0150", "K02X", "ODONTO B"),
                   ("D1110", "K02X", "ODONTO"), ("D1110", "K02X", "ODONTO B")]
