"""Non-physician visit staging and fact on hand-built rows."""

from __future__ import annotations

import datetime as dt

from medlake.plans import nonphysician

D = dt.date(2024, 3, 5)
T = dt.datetime(2024, 3, 5, 9, 30)


def _visits(spark):
    # Made-up visit records: two active (one repeated), one inactive.
    rows = [("1", "004", 7, "01", "E21", "B1", "005", "1", "11111111", D, T, "P1", "1", "1", "2", "1"),
            ("1", "004", 7, "01", "E21", "B1", "005", "1", "11111111", D, T, "P1", "1", "1", "2", "1"),
            ("1", "004", 8, "01", "E21", "B1", "005", "1", "11111111", D, T, "P2", "1", "1", "1", "1"),
            ("1", "004", 9, "01", "E21", "B1", "005", "1", "11111111", D, T, "P1", "1", "1", "1", "0")]
    return spark.createDataFrame(rows, "cod_oricentro string, cod_centro string, acto_med long, "
                                       "cod_area string, cod_servicio string, cod_actividad string, "
                                       "cod_subactividad string, cod_tipdoc_medico string, "
                                       "dni_medico string, fecha_atencion date, "
                                       "hora_atencion timestamp_ntz, doc_paciente string, "
                                       "cod_tipo_paciente string, cod_tipo_seguro string, "
                                       "cod_eps string, cod_estado_registro string")


def _appointments(spark):
    # Made-up appointment of encounter 7, stored twice.
    start, end = dt.datetime(2024, 3, 5, 8, 0), dt.datetime(2024, 3, 5, 14, 0)
    row = ("1", "004", 7, "01", "E21", "B1", "005", "1", "11111111", D, start, end,
           dt.date(2024, 2, 20))
    return spark.createDataFrame([row, row], "cod_oricentro string, cod_centro string, acto_med long, "
                                             "cod_area string, cod_servicio string, "
                                             "cod_actividad string, cod_subactividad string, "
                                             "cod_tipdoc_medico string, cod_doc_medico string, "
                                             "fecha_cita date, horaini timestamp_ntz, "
                                             "horafin timestamp_ntz, fecha_solicitud date")


def _shifts(spark):
    # Made-up shift matching the appointment's key, stored twice.
    start, end = dt.datetime(2024, 3, 5, 8, 0), dt.datetime(2024, 3, 5, 14, 0)
    row = ("1", "004", "01", "E21", "B1", "005", "1", "11111111", D, start, end, "2", 6.0, "2", None)
    return spark.createDataFrame([row, row], "oricenasicod string, cenasicod string, arehoscod string, "
                                             "servhoscod string, actcod string, actespcod string, "
                                             "tipdocidenpercod string, perasisdocidennum string, "
                                             "properfec date, properturhorini timestamp_ntz, "
                                             "properturhorfin timestamp_ntz, "
                                             "propertipoprogperscod string, "
                                             "properprohortot double, estprogcitcod string, "
                                             "motsusprogcod string")


def _persons(spark):
    # Made-up person records: P1 enrolled twice, the newer one counts.
    rows = [(1, "1", "P1", "01/01/2010", dt.date(1980, 3, 1), "1", "010", "1"),
            (2, "1", "P1", "01/01/2020", dt.date(1980, 1, 1), "0", "004", "2")]
    return spark.createDataFrame(rows, "persecnum long, pertipdocidencod string, perdocidennum string, "
                                       "perinsfec string, pernacfec date, persexocod string, "
                                       "percenasiadscod string, pertipoparecod string")


def test_stage_keeps_one_row_per_active_visit_with_chains(spark):
    staged = nonphysician.stage_nonmedical_visits(_visits(spark), _appointments(spark),
                                                  _shifts(spark), _persons(spark))
    assert staged.columns == nonphysician.VISIT_COLUMNS
    rows = sorted(staged.collect(), key=lambda r: r["acto_med"])
    assert [r["acto_med"] for r in rows] == [7, 7, 8]
    r = rows[0]
    assert (r["periodo"], r["anio"], r["hora_aten"], r["fecha_atencion"]) == ("202403", "2024", "09:30",
                                                                            "05/03/2024")
    assert (r["anio_edad"], r["meses"], r["sexo"], r["cas_adscripcion"]) == (44, 2, "F", "004")
    assert (r["fecha_solic"], r["fecha_cita"], r["turno"]) == ("20/02/2024", "05/03/2024", "08:00-14:00")
    assert (r["cod_tip_programacion_pers"], r["cod_estado_programacion"], r["pertenece"]) == ("2", "2", "EPS")
    other = rows[2]
    assert other["turno"] == "-" and other["pertenece"] is None and other["anio_edad"] is None


def test_fact_adds_primary_diagnosis_of_the_month(spark):
    staged = nonphysician.stage_nonmedical_visits(_visits(spark), _appointments(spark),
                                                  _shifts(spark), _persons(spark))
    # Made-up diagnosis lines: encounter 8 has two primary lines, encounter 7 one in another month.
    diags = spark.createDataFrame(
        [("1", "004", 8, "J45.1", 1, "202403"), ("1", "004", 8, "K02X", 1, "202403"),
         ("1", "004", 8, "Z00.0", 2, "202403"), ("1", "004", 7, "J00", 1, "202404")],
        "atenamboricenasicod string, atenambcenasicod string, atenambnum long, diagcod string, "
        "atenambdiagord int, periodo string")
    got = sorted((r["acto_med"], r["diagcod"] or "") for r in
                 nonphysician.nonmedical_visits(staged, diags).collect())
    assert got == [(7, ""), (7, ""), (8, "J45.1"), (8, "K02X")]
