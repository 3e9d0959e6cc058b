"""Patient histories, emergency indicators, leading causes of care, the activity report and the patient index."""

from __future__ import annotations

import datetime as dt

import pytest

from medlake import jobs
from medlake.plans.emergency_indicators import emergency_mortality
from medlake.sources.tables import Tables
from tests.conftest import data_dir

SQL_JOBS = ["activity_report", "attendance_history", "care_episodes", "emergency_occupancy", "morbidity_profile"]


def _rows(spark, table, *rows):
    """Made-up rows with the schema of a real table."""
    schema = getattr(Tables(spark, data_dir("odd")), table).schema
    return spark.createDataFrame([{f.name: row.get(f.name) for f in schema} for row in rows], schema)


def test_history_leaves_out_the_booked_encounter_and_the_booking_day(spark):
    from medlake.plans.patient_history import attendance_history

    def cita(num, day, state, created=None):
        return dict(cod_oricentro="1", cod_centro="1", acto_med=num, doc_paciente="5", fecha_cita=dt.date(2024, 1, day),
                    cod_estado_cita=state, fecha_creacion=created and dt.datetime(2024, 1, created, 9))

    rows = _rows(spark, "appointments", cita(1, 2, "4"), cita(1, 2, "4"), cita(1, 3, None), cita(2, 5, "4"), cita(2, 6, "1"),
                 cita(2, 9, "4", 8), cita(3, 20, "1", 5), cita(4, 20, "1", 2))
    got = {(r.acto_med, r.fecha_cita.day): (r.citas_previas, r.asistidas, r.ultima_cita and r.ultima_cita.day, r.ultima_asistida)
           for r in attendance_history(rows).collect()}
    assert got[2, 9] == (2, 1, 3, False)  # its own earlier days don't count, nor do copies
    assert got[3, 20] == (2, 1, 3, False)
    assert got[4, 20] == got[1, 2] == (0, 0, None, None)


def test_deaths_within_a_day(spark):
    def stay(num, **more):
        return dict(dict(admemeoricenasicod="1", admemecenasicod="2", admemeactmednum=num, admemearehoscod="02", periodo="202401",
                         admemeadmfec="10-01-2024", admemeadmhor="08:00:00", actmedestregcod="1"), **more)

    stays = _rows(spark, "admissions", *[stay(n) for n in range(5)], stay(5, admemeadmhor="x"), stay(6, actmedestregcod="0"))
    at = dt.datetime(2024, 1, 11, 8)
    deaths = spark.createDataFrame(
        [("1", "2", 0, at), ("1", "2", 1, at - dt.timedelta(seconds=1)), ("1", "2", 1, at), ("1", "2", 2, None),
         ("1", "2", 5, at), ("1", "2", 6, at), ("1", "2", 99, at)],
        "cod_oricentro string, cod_centro string, acto_med long, fallecio timestamp_ntz")
    row = emergency_mortality(stays, deaths).first()
    assert (row.ingresos, row.fallecidos, row.fallecidos_24h, row.tasa) == (6, 4, 1, 4 / 6)


def test_occupancy_at_midnight_and_at_a_change_of_patients(spark):
    from medlake.plans.emergency_indicators import emergency_occupancy

    def stay(num, begin, end):
        return dict(admemeoricenasicod="1", admemecenasicod="2", admemeactmednum=num, admemearehoscod="02", actmedestregcod="1",
                    admemeadmfec=begin[:10], admemeadmhor=begin[11:], admemealtadmfec=end[:10], admemealtadmhor=end[11:])

    rows = emergency_occupancy(_rows(
        spark, "admissions", stay(1, "10-01-2024 12:00:00", "12-01-2024 00:00:00"), stay(2, "10-01-2024 06:00:00", "10-01-2024 12:00:00"),
        stay(3, "11-01-2024 06:00:00", "11-01-2024 06:00:00"))).collect()
    assert sorted((r.fecha.day, r.pacientes, r.maximo, r.hora_maximo.hour, r.ocupacion_media) for r in rows) == [
        (10, 2, 1, 6, 0.75), (11, 1, 1, 0, 1.0)]


def _patients(rows):
    """Groups found one link at a time."""
    group = {r.persecnum: {r.persecnum} for r in rows}
    seen = {}
    for r in rows:
        for key in ((r.pertipdocidencod, r.perdocidennum),
                    (r.perapepatdes, r.perapematdes, r.perprinomdes, r.pernacfec and str(r.pernacfec), r.persexocod)):
            key = tuple(part and part.strip(" ").lower() for part in key)
            if all(key):
                one, two = group[seen.setdefault(key, r.persecnum)], group[r.persecnum]
                if one is not two:
                    one |= two
                    group.update(dict.fromkeys(two, one))
    return group


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_patient_index_follows_every_link(spark, scale):
    rows = Tables(spark, data_dir(scale)).persons.collect()

    def enrolled(r):
        try:
            return dt.datetime.strptime(r.perinsfec or "", "%d/%m/%Y")
        except ValueError:
            return dt.datetime.min

    groups, by_id = _patients(rows), {r.persecnum: r for r in rows}
    want = {n: (min(g), len(g), max(g, key=lambda m: (enrolled(by_id[m]), m))) for n, g in groups.items()}
    assert {r.persecnum: tuple(r)[1:] for r in jobs.patient_index(spark, data_dir(scale)).collect()} == want


def test_patient_index_follows_a_long_chain(spark):
    # Made-up records: neighbours share a document or a name by turns.
    chain = [dict(persecnum=(n * 37) % 101, pertipdocidencod="1", perdocidennum=str(n // 2), perapepatdes=str((n + 1) // 2),
                  perapematdes="x", perprinomdes="y", pernacfec=dt.date(2000, 1, 1), persexocod="1") for n in range(101)]
    from medlake.plans.persons import patient_index
    assert {(r.paciente, r.registros) for r in patient_index(_rows(spark, "persons", *chain)).collect()} == {(0, 101)}
