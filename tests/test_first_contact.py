"""First contact per network: which visits and attentions count."""

from __future__ import annotations

import datetime as dt

from medlake.plans import patients


def test_first_contact_rules(spark):
    # Made-up visits: P1 at home centre on 10 Mar, P1 away from home on 1 Feb.
    visits = spark.createDataFrame(
        [("1", "004", "P1", dt.date(2024, 3, 10), "004"), ("1", "010", "P1", dt.date(2024, 2, 1), "004")],
        "cod_oricentro string, cod_centro string, doc_paciente string, fecha_atencion date, "
        "cas_adscripcion string")
    # Made-up attentions of three admissions: unit 31 coded, unit 31 S/COD, unit 05 coded.
    att = spark.createDataFrame(
        [("1", "004", 1, "1", "05-03-2024", "P1"), ("1", "004", 2, "1", "01-01-2024", "P1"),
         ("1", "004", 3, "1", "02-01-2024", "P1")],
        "ateemeoricenasicod string, ateemecenasicod string, ateemeactmednum long, "
        "ateemesecnum string, ateemefec string, doc_paciente string")
    diags = spark.createDataFrame(
        [("1", "004", 1, "1", "J45.1"), ("1", "004", 2, "1", "S/COD"), ("1", "004", 3, "1", "K02X")],
        "ateemeoricenasicod string, ateemecenasicod string, ateemeactmednum long, "
        "ateemesecnum string, diagcod string")
    adm = spark.createDataFrame([("1", "004", 1, "31", "E"), ("1", "004", 2, "31", "E"), ("1", "004", 3, "05", "E")],
                                "admemeoricenasicod string, admemecenasicod string, "
                                "admemeactmednum long, admemetopemecod string, admemeemecod string")
    # Local unit 31 is standard unit 05; local unit 05 is standard unit 02.
    units = spark.createDataFrame([("004", "31", "E", "05"), ("004", "05", "E", "02")],
                                  "cod_centro string, cod_topico string, cod_emergencia string, cod_estandar string")
    dental = spark.createDataFrame([("1", "P1", dt.date(2024, 3, 1))],
                                   "network string, doc_paciente string, seen_on date")
    sources = patients.first_contact_sources(visits, att, diags, adm, units, {"dental": dental})
    got = {(r["source"], r["first_date"]) for r in
           patients.first_seen(patients.dated_contacts(sources), ("network",)).collect()}
    assert got == {("physician", dt.date(2024, 3, 10)), ("emergency", dt.date(2024, 3, 5)),
                   ("dental", dt.date(2024, 3, 1)), ("all", dt.date(2024, 3, 1))}
