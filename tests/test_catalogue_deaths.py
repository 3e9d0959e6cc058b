"""Diagnosis hierarchy flattening and emergency death records."""

from __future__ import annotations

from medlake.plans import diagnosis_catalogue, emergency


def test_flatten_hierarchy_left_joins_each_level(spark):
    # Made-up catalogue rows.
    leaves = spark.createDataFrame(
        [("J45.1", "ASMA", "10", "J45", "1"), ("K02X", "CARIES", "11", "K02", "X"),
         ("Q99", "OTRA", "17", None, None), ("bad", "MAL", None, None, None)],
        "diagcod string, diagdes string, edxcapcod string, edxgpocod string, edxsgpcod string")
    caps = spark.createDataFrame([("10", "RESPIRATORIO"), ("11", "DIGESTIVO"), ("11", "DIGESTIVO B")],
                                 "edxcapcod string, edxcapdes string")
    gpos = spark.createDataFrame([("10", "J45", "ASMA G"), ("11", "K02", "CARIES G")],
                                 "edxcapcod string, edxgpocod string, edxgpodes string")
    sgps = spark.createDataFrame([("10", "J45", "1", "ASMA 1")],
                                 "edxcapcod string, edxgpocod string, edxsgpcod string, edxsgpdes string")
    got = sorted(tuple(r) for r in
                 diagnosis_catalogue.flatten_hierarchy(leaves, caps, gpos, sgps).collect())
    assert got == [("J45.1", "ASMA", "RESPIRATORIO", "ASMA G", "ASMA 1"),
                   ("K02X", "CARIES", "DIGESTIVO", "CARIES G", None),
                   ("K02X", "CARIES", "DIGESTIVO B", "CARIES G", None),
                   ("Q99", "OTRA", None, None, None),
                   ("bad", "MAL", None, None, None)]


def test_emergency_deaths_keeps_active_emergency_records(spark):
    # Made-up death records.
    rows = [("1", "004", 10, "02", "1", "1", "2", 80, "2024", "202401"),
            ("1", "004", 11, "02", "0", "1", "2", 70, "2024", "202401"),
            ("1", "004", 12, "03", "1", "1", "2", 60, "2024", "202402"),
            ("2", "010", 13, "02", "1", None, None, None, "2025", "202512")]
    df = spark.createDataFrame(rows, "deforicenasicod string, defcenasicod string, defactmednum long, "
                                     "defarehoscod string, defestregcod string, "
                                     "deftipdocidenpercod string, tipo_paciente string, "
                                     "defanoedad int, anio string, periodo string")
    out = emergency.emergency_deaths(df)
    assert out.columns == emergency.DEATH_COLUMNS
    assert sorted(tuple(r) for r in out.collect()) == [
        ("1", "004", "202401", "2024", "1", "2", 10, 80),
        ("2", "010", "202512", "2025", None, None, 13, None)]
