"""Procedures, surgery, laboratory and the indicators over several facts, on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from medlake import jobs
from medlake.plans.emergency_returns import emergency_returns as find_returns
from medlake.plans.laboratory import stage_lab_results
from medlake.plans.procedures import procedures_outside_theatre, stage_outpatient_procedures, stage_ward_procedures
from medlake.plans.productivity import consultation_yield
from medlake.plans.sql import job_sql
from medlake.plans.staging import stage_visits
from medlake.plans.surgery import stage_surgeries, stage_suspended_surgeries
from medlake.sources.tables import Tables
from medlake.streaming import attention_days
from tests.compare import assert_same, duck
from tests.conftest import data_dir

DAY = dt.date(2024, 5, 10)


def at(hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 5, 10, hour, minute)


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up rows with the schemas of the real tables."""
    real = Tables(spark, data_dir("odd"))

    def make(name, *rows):
        schema = getattr(real, name).schema
        return spark.createDataFrame([{f.name: row.get(f.name) for f in schema} for row in rows], schema)

    line = dict(atenprcpscod="100", cpsdes=" BIOPSIA\r\n ", cpslistado="1", atenprdcant=2)
    head = dict(atenproarehoscod="01", atenproestregcod="1", atenproproperfec=DAY, lines=[line, line])
    ward = dict(ateproarehoscod="02", ateproestregcod="1", ateproproperfec=DAY, atepronumsec="1",
                lines=[dict(ateprcpscod="200", cpslistado="1", ateprdcant=1)])
    key = dict(oricenasicod="1", cenasicod="004", actmednum=7)
    shift = dict(arehoscod="01", servhoscod="A", actcod="91", actespcod="1", tipdocidenpercod="1",
                 perasisdocidennum="9", properfec=DAY, properturhorini=at(8), properturhorfin=at(14))
    slot = dict(cod_area="01", cod_servicio="A", cod_actividad="91", cod_subactividad="1", cod_tipdoc_medico="1",
                cod_doc_medico="9", fecha_cita=DAY, horaini=at(8), horafin=at(14))
    make.encounters = make(
        "encounters",
        dict(key, actmedpacsecnum=1, procedures=[head, dict(head, atenproestregcod="2")], ward_procedures=[]),
        dict(key, actmednum=8, ward_procedures=[ward, dict(ward, lines=[]), dict(ward, ateproestregcod="0")]))
    make.persons = make("persons", dict(persecnum=1, perdocidennum="55", pernacfec=dt.date(1984, 5, 11), persexocod="0"))
    make.appointments = make("appointments", *[dict(slot, cod_oricentro="1", cod_centro="004", acto_med=7)] * 2)
    make.shifts = make("shifts", dict(shift, oricenasicod="1", cenasicod="004", properprohortot=Decimal(6)))
    return make


def chain(t):
    return t.encounters, t.persons, t.appointments, t.shifts


def test_outpatient_procedures_follow_their_chains(tables):
    rows = stage_outpatient_procedures(*chain(tables)).collect()
    assert len(rows) == 2  # the repeated line stays, the inactive header goes
    r = rows[0]
    assert (r.doc_paciente, r.anio_edad, r.sexo, r.turno, r.procedimiento, r.periodo) == (
        "55", 39, "F", "08:00-14:00", "BIOPSIA", "202405")


def test_visits_follow_their_chains(tables):
    visit = dict(cod_oricentro="1", cod_centro="004", acto_med=7, doc_paciente="55", fecha_atencion=dt.date(2024, 6, 11))
    visits = tables("visits", visit, visit, dict(visit, acto_med=9, doc_paciente=None))
    rows = stage_visits(visits, tables.appointments, tables.shifts, tables.persons).collect()
    assert sorted((r.acto_med, r.turno, r.horas_programadas, r.edad_anios, r.edad_meses, r.periodo) for r in rows) == [
        (7, "08:00-14:00", 6, 40, 1, "202406")] * 2 + [(9, "-", None, None, None, "202406")]


def test_ward_headers_without_lines_stay(tables):
    rows = stage_ward_procedures(*chain(tables)).collect()
    assert sorted((r.cod_procedimiento or "", r.turno) for r in rows) == [("", "-"), ("200", "-")]


def request(**more):
    report = dict(infopesecnum="1", infopefec=DAY, infopeingsophor=at(9), infopesoptpo=at(10, 30), infopeopetpo=at(2),
                  procedures=[dict(infopecpscod="100", grdcmccod="03")],
                  surgeons=[dict(infopeperordnum="2", infopeperasisdocidennum="x"),
                            dict(infopeperordnum="1", infopeperasisdocidennum="first")])
    return dict(dict(solopeoricenasicod="1", solopecenasicod="004", solopenum=1, solopeactmednum=7, estsopcod="2",
                     solopeprofec=DAY, solopesalopecod="5", anio="2024", periodo="202405", reports=[report]), **more)


def test_surgeries_take_the_first_surgeon_and_fall_back_to_report_times(tables):
    void = dict(infopeanedesope="00", infopehiniope=at(1))
    valid = dict(infopeanedesope="01", infopeaneanecod="06", infopehfinope=at(11))
    requests = tables("surgery_requests", request(anaesthesia=[void, valid]), request(solopenum=2, solopeactmednum=None))
    one, two = sorted(stage_surgeries(requests, tables.encounters, tables.persons).collect(), key=lambda r: r.num_solicitud)
    assert (one.dni_medico, one.cod_anestesia, one.doc_paciente, one.cod_complejidad) == ("first", "06", "55", "03")
    assert (one.hora_ini_operacion, one.hora_fin_operacion, one.duracion_sala) == ("09:00", "11:00", "02:00")
    assert (two.cod_anestesia, two.doc_paciente, two.hora_fin_operacion) == (None, None, "10:30")


def test_theatre_records_confirm_procedures(tables):
    staged = stage_outpatient_procedures(*chain(tables)), stage_ward_procedures(*chain(tables))
    surgeries = stage_surgeries(tables("surgery_requests", request()), tables.encounters, tables.persons)
    codes = [r.cod_procedimiento for r in procedures_outside_theatre(*staged, surgeries).collect()]
    assert codes == ["200"]
    without_room = surgeries.where("cod_sala is null")
    assert procedures_outside_theatre(*staged, without_room).count() == 3


def test_suspended_requests_give_each_pair_once(tables):
    ill = [dict(solopediagcod=c) for c in ("A", "B", "A")]
    requests = tables("surgery_requests", request(estsopcod="3", diagnoses=ill, procedures=[dict(solopecpscod="1")] * 2),
                      request(estsopcod="3", solopenum=2), request(solopenum=3),
                      request(estsopcod="3", solopenum=4, solopeprofec=None))
    rows = stage_suspended_surgeries(requests, tables.encounters, tables.persons).collect()
    assert sorted((r.num_solicitud, r.cod_diagnostico or "", r.cod_procedimiento or "") for r in rows) == [
        (1, "A", "1"), (1, "B", "1"), (2, "", "")]


def test_lab_results_are_distinct_and_preventive(tables):
    exam = dict(resexaoricenasicod="1", resexacenasicod="004", resexasolexanum=1, resexacpscod="9", resexafec=DAY,
                actespnom="PLAN PREVENIR", solexaactmedorinum=7, ranges=[dict(resexvplldetord=1)] * 2)
    results = tables("lab_results", exam, exam, dict(exam, actespnom="CONTROL"), dict(exam, actespnom=None),
                     dict(exam, resexacpscod="8", ranges=None, solexaactmedorinum=None))
    rows = stage_lab_results(results, tables.encounters, tables.persons).collect()
    assert sorted((r.examen, r.orden_plantilla, r.doc_paciente) for r in rows) == [("8", None, None), ("9", 1, "55")]


@pytest.mark.parametrize("name", ["theatre_indicators", "emergency_returns", "daily_attention_counts"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    assert_same(getattr(jobs, name)(spark, folder), duck(folder), job_sql(name))


def test_yield_sums_both_facts(spark):
    keys = "periodo string, cod_oricentro string, cod_centro string, cod_especialidad string"
    hours = spark.createDataFrame([("202401", "1", "2", None, Decimal("1.50")), ("202401", "1", "2", None, Decimal("2.50")),
                                   ("202401", "1", "2", "x", None)], keys + ", horas_efec_def decimal(10,2)")
    visits = spark.createDataFrame([("202401", "1", "2", None)] * 8 + [("202402", "1", "2", "y")], keys)
    got = {(r.periodo, r.cod_especialidad): (float(r.horas), r.consultas, r.rendimiento)
           for r in consultation_yield(hours, visits).collect()}
    assert got == {("202401", None): (4.0, 8, 2.0), ("202401", "x"): (0.0, 0, None), ("202402", "y"): (0.0, 1, None)}


def test_closed_days_stay_and_a_restart_counts_once(spark, tmp_path):
    def land(name, *days):
        rows = [dict(ateemeoricenasicod="1", ateemecenasicod="2", ateemeactmednum=k, ateemesecnum="1",
                     ateemearehoscod="02", ateemefec=day) for k, day in enumerate(days)]
        schema = Tables(spark, data_dir("odd")).attentions.schema
        spark.createDataFrame([{f.name: r.get(f.name) for f in schema} for r in rows], schema).write.parquet(
            f"{tmp_path}/in/{name}")
        stream = spark.readStream.schema(schema).parquet(f"{tmp_path}/in/*")
        counts = attention_days.daily_attention_counts(stream, Tables(spark, data_dir("odd")).movements, "2 days")
        attention_days.write_attention_days(counts, f"{tmp_path}/out", f"{tmp_path}/state").awaitTermination()
        return {str(r.fecha): r.atenciones for r in attention_days.read_attention_days(spark, f"{tmp_path}/out").collect()}

    assert land("a", "01-03-2024", "01-03-2024", "09-03-2024") == {"2024-03-01": 2, "2024-03-09": 1}
    # The first day is closed by now, the second is not.
    assert land("b", "01-03-2024", "09-03-2024") == {"2024-03-01": 2, "2024-03-09": 2}


def test_mistyped_dates_do_not_close_real_days(spark, tmp_path):
    # Made-up dates, two of them mistyped.
    schema = Tables(spark, data_dir("odd")).attentions.schema

    def land(name, *days):
        rows = [dict(ateemeoricenasicod="1", ateemecenasicod="2", ateemeactmednum=k, ateemesecnum="1",
                     ateemearehoscod="02", ateemefec=day) for k, day in enumerate(days)]
        spark.createDataFrame([{f.name: r.get(f.name) for f in schema} for r in rows], schema).write.parquet(f"{tmp_path}/in/{name}")
        counts = attention_days.daily_attention_counts(spark.readStream.schema(schema).parquet(f"{tmp_path}/in/*"),
                                                       Tables(spark, data_dir("odd")).movements)
        attention_days.write_attention_days(counts, f"{tmp_path}/out", f"{tmp_path}/state").awaitTermination()
        return {str(r.fecha): r.atenciones for r in attention_days.read_attention_days(spark, f"{tmp_path}/out").collect()}

    land("a", "31-12-9999", "01-03-2024", "01-01-1900")
    assert land("b", "01-03-2024", "31-12-9999", "01-01-1900", "02-03-2024") == {
        "9999-12-31": 2, "2024-03-01": 2, "1900-01-01": 2, "2024-03-02": 1}


def test_report_reads_like_text(tables):
    from medlake.plans.procedures import procedure_report
    rows = procedure_report(*chain(tables)).collect()
    assert len(rows) == 2 and procedure_report(*chain(tables), year="2023").count() == 0
    r = rows[0]
    assert (r.dni, r.edad_anios, r.sexo, r.fecha_atencion, r.procedimiento, r.cantidad, r.turno, r.acto_med) == (
        "55", 39, "F", "10/05/2024", "BIOPSIA", 2, "08:00-14:00", 7)


def test_requests_keep_plain_columns_and_take_the_scheduled_month(tables):
    from medlake.plans.surgery import stage_surgery_requests
    # The second request is filed under another month than it is scheduled for.
    requests = tables("surgery_requests", request(), request(solopenum=2, periodo="202312", anio="2023"),
                      request(solopenum=3, solopeprofec=None))
    staged = stage_surgery_requests(requests)
    assert not any(kind.startswith("array") for _, kind in staged.dtypes)
    assert sorted((r.solopenum, r.anio, r.periodo, r.solopesalopecod, r.estsopcod) for r in staged.collect()) == [
        (1, "2024", "202405", "5", "2"), (2, "2024", "202405", "5", "2")]


def test_theatre_counts_a_request_once(tables):
    from medlake.plans.surgery import theatre_indicators
    report = request()["reports"][0]
    later = dict(report, infopefec=DAY + dt.timedelta(days=9))
    asked = DAY - dt.timedelta(days=4)
    requests = tables("surgery_requests", request(reports=[later, report], solopefec=asked), request(solopenum=2, estsopcod="3", reports=[]))
    row = theatre_indicators(requests).first().asDict()
    assert row["tasa_suspension"] == 0.5 and row["espera_media"] == 4


def test_returns_at_the_edges(tables):
    def stay(num, begin, end):
        return dict(admemeoricenasicod="1", admemecenasicod="2", admemeactmednum=num, admemearehoscod="02", actmedestregcod="1",
                    admemeadmfec=begin[:10], admemeadmhor=begin[11:], admemealtadmfec=end[:10], admemealtadmhor=end[11:])

    def returns(*stays):
        seen = [dict(ateemeoricenasicod="1", ateemecenasicod="2", ateemeactmednum=s["admemeactmednum"], ateemesecnum="1",
                     doc_paciente="55") for s in stays]
        found = find_returns(tables("admissions", *stays), tables("attentions", *seen)).collect()
        return sorted((r.acto_med, r.acto_med_previo, r.horas) for r in found)

    first = stay(1, "01-01-2024 00:00:00", "01-01-2024 10:00:00")
    assert returns(first, stay(2, "04-01-2024 10:00:00", "05-01-2024 00:00:00")) == [(2, 1, 72.0)]
    assert returns(first, stay(2, "04-01-2024 10:00:01", "05-01-2024 00:00:00")) == []
    # a stay that ends as it begins is no return to itself
    assert returns(first, stay(2, "01-01-2024 12:00:00", "01-01-2024 12:00:00")) == [(2, 1, 2.0)]
    # of discharges at the same moment the highest encounter is named
    assert returns(first, dict(first, admemeactmednum=3, admemeadmhor="01:00:00"), stay(4, "01-01-2024 11:00:00", "02-01-2024 00:00:00"))[-1] == (4, 3, 1.0)
