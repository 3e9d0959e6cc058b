"""Emergency care: attentions, observation stays and admission diagnostics.

An encounter is (origin, centre, number).  Attention sequence numbers are
text and are compared as numbers, so ``'10'`` comes after ``'9'``.  Times
are parsed from ``dd-MM-yyyy`` and ``HH:mm:ss`` texts into timestamps
without time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlake import codes as C
from medlake.functions.dates import (elapsed_seconds, hours_minutes_text, parse_dmy,
                                     parse_dmy_hms)
from medlake.functions.text import pad_code
from medlake.operators.groups import best_per_key
from medlake.operators.joins import anti_join, semi_join

ADM_KEYS = ["admemeoricenasicod", "admemecenasicod", "admemeactmednum"]
ATT_KEYS = ["ateemeoricenasicod", "ateemecenasicod", "ateemeactmednum"]
ADMISSION_COLUMNS = ADM_KEYS + ["admemearehoscod", "admemeemecod", "admemetopemecod",
                                "anio", "periodo"]
ATTENTION_COLUMNS = [
    "cod_oricentro", "cod_centro", "anio", "periodo", "cod_topico", "acto_med", "fecha_aten",
    "hora_aten", "cod_tipo_paciente", "cod_prioridad", "cod_diagnostico", "cod_emergencia",
    "secuen_aten", "cod_area", "cod_estandar", "cod_tipdoc_paciente", "doc_paciente",
    "anio_edad", "sexo",
]
STAY_COLUMNS = [
    "cod_oricentro", "cod_centro", "anio", "periodo", "cod_estandar", "cod_tipo_paciente",
    "cod_area", "cod_servicio", "cod_tipo_parentesco", "acto_med", "fecha_admision",
    "hora_admision", "fecha_alta", "hora_alta_adm", "cod_diag_emer", "estancia_horas",
    "rango_estancia",
]


def sequence_number(c: str | Column) -> Column:
    """A text sequence number in a form that orders as numbers do; NULL when it is not one.

    Without leading zeros, a longer number is larger and equal lengths order as text.
    """
    c = F.col(c) if isinstance(c, str) else c
    digits = F.regexp_replace(F.trim(c), "^0+(?=[0-9])", "")
    return F.when(digits.rlike("^[0-9]+$"), F.struct(F.length(digits).alias("size"), digits.alias("digits")))


def _pairs(left: Sequence[str], right: Sequence[str]) -> list[tuple[str, str]]:
    return list(zip(left, right))


def parse_admission_times(admissions: DataFrame) -> DataFrame:
    """Admission and discharge moments; the discharge day alone when its time is missing."""
    return admissions.select(
        *ADM_KEYS,
        parse_dmy_hms("admemeadmfec", "admemeadmhor").alias("admitted_at"),
        parse_dmy_hms("admemealtadmfec", "admemealtadmhor").alias("discharged_at"),
        parse_dmy("admemealtadmfec").alias("discharged_day"))


def admissions_with_diagnosis(admissions: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Admissions with at least one diagnosis line carrying a code (any ordinal)."""
    coded = diagnoses.where(F.col("diagcod").isNotNull())
    return semi_join(admissions, coded, _pairs(ADM_KEYS, ATT_KEYS)).select(*ADMISSION_COLUMNS)


def admissions_without_diagnosis(admissions: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Admissions with no coded diagnosis line, for follow-up of incomplete records."""
    coded = diagnoses.where(F.col("diagcod").isNotNull())
    return anti_join(admissions, coded, _pairs(ADM_KEYS, ATT_KEYS)).select(*ADMISSION_COLUMNS)


def emergency_units_by_year(admissions: DataFrame, years: Sequence[str] = ("2024", "2025")) -> DataFrame:
    """Distinct (centre, care unit, emergency code) used in any of the years."""
    return (admissions.where(F.col("anio").isin(list(years)))
            .select("admemecenasicod", "admemetopemecod", "admemeemecod").distinct())


def first_attention(attentions: DataFrame) -> DataFrame:
    """The attention with the smallest numeric sequence of every encounter."""
    numbered = attentions.withColumn("__seq", sequence_number("ateemesecnum")).where(
        F.col("__seq").isNotNull())
    cols = [c for c in attentions.columns]
    return best_per_key(numbered, ATT_KEYS, ["__seq"] + [c for c in cols if c not in ATT_KEYS],
                        cols).select(*cols)


def _primary_lines_with_attention(diagnoses: DataFrame, attentions: DataFrame,
                                  attention_cols: Sequence[str]) -> DataFrame:
    """Primary diagnosis lines joined to their attention (same encounter and sequence)."""
    lines = diagnoses.where(F.col("ateemediagord") == "1").select(
        *ATT_KEYS, "ateemesecnum", "diagcod")
    att = attentions.select(*[F.col(c).alias(f"__a_{c}") for c in ATT_KEYS + ["ateemesecnum"]],
                            *[F.col(c).alias(f"__att_{c}") for c in attention_cols])
    test = None
    for c in ATT_KEYS + ["ateemesecnum"]:
        t = lines[c] == att[f"__a_{c}"]
        test = t if test is None else test & t
    return lines.join(att, test, "inner").drop(*[f"__a_{c}" for c in ATT_KEYS + ["ateemesecnum"]])


def _last_diagnosis(lines: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Per encounter (and extra keys): the code on the highest numeric sequence.

    Ties go to the smallest code, NULL codes last.  One partially
    aggregated ``min_by``, so a busy encounter never sits in one task.
    """
    seq = sequence_number("ateemesecnum")
    falling = F.translate(seq["digits"], "0123456789", "9876543210")
    rank = F.struct(-seq["size"], falling, F.col("diagcod").isNull(), F.col("diagcod"))
    return (lines.where(seq.isNotNull())
            .groupBy(*ATT_KEYS, *extra_keys)
            .agg(F.min_by("diagcod", rank).alias("cod_diag_emer")))


def last_primary_diagnosis(admissions: DataFrame, attentions: DataFrame,
                           diagnoses: DataFrame) -> DataFrame:
    """The most recent primary diagnosis of each admission (NULL when it has none)."""
    lines = _primary_lines_with_attention(diagnoses, attentions, [])
    last = _last_diagnosis(lines)
    adm = admissions.select(*ADM_KEYS, "periodo")
    test = None
    for a, b in zip(ADM_KEYS, ATT_KEYS):
        t = adm[a] == last[b]
        test = t if test is None else test & t
    return adm.join(last, test, "left").select(*ADM_KEYS, "periodo", "cod_diag_emer")


def _observation_admissions(admissions: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Emergency-area admissions mapped to the observation room (duplicates multiply)."""
    xw = crosswalk.where(F.col("cod_estandar") == C.UNIT_OBSERVATION).select(
        F.col("cod_centro").alias("__x_cen"), F.col("cod_topico").alias("__x_top"),
        F.col("cod_emergencia").alias("__x_eme"), "cod_estandar")
    adm = admissions.where(F.col("admemearehoscod") == C.AREA_EMERGENCY)
    test = ((adm["admemecenasicod"] == xw["__x_cen"]) & (adm["admemetopemecod"] == xw["__x_top"]) &
            (adm["admemeemecod"] == xw["__x_eme"]))
    return adm.join(xw, test, "inner").drop("__x_cen", "__x_top", "__x_eme")


def _stay_select(df: DataFrame, text: Column, band: Column) -> DataFrame:
    return df.select(
        F.col("admemeoricenasicod").alias("cod_oricentro"),
        F.col("admemecenasicod").alias("cod_centro"), "anio", "periodo", "cod_estandar",
        F.col("actmedtipopacicod").alias("cod_tipo_paciente"),
        F.col("actmedarehoscod").alias("cod_area"),
        F.col("actmedservhoscod").alias("cod_servicio"),
        F.col("tipoparecod").alias("cod_tipo_parentesco"),
        F.col("admemeactmednum").alias("acto_med"),
        F.col("admemeadmfec").alias("fecha_admision"),
        F.col("admemeadmhor").alias("hora_admision"),
        F.col("admemealtadmfec").alias("fecha_alta"),
        F.col("admemealtadmhor").alias("hora_alta_adm"),
        "cod_diag_emer", text.alias("estancia_horas"), band.cast("int").alias("rango_estancia"))


def _join_last(adm: DataFrame, last: DataFrame, period_key: str, last_period: str) -> DataFrame:
    test = None
    for a, b in zip(ADM_KEYS + [period_key], ATT_KEYS + [last_period]):
        t = adm[a] == last[b]
        test = t if test is None else test & t
    return adm.join(last, test, "left").drop(*ATT_KEYS, last_period)


def emergency_stays(admissions: DataFrame, attentions: DataFrame, diagnoses: DataFrame,
                    crosswalk: DataFrame) -> DataFrame:
    """Observation-room stays: length, 24-hour range and last primary diagnosis.

    The diagnosis is the primary line on the highest attention sequence of
    the admission's year.  Admissions whose diagnosis is missing or the
    ``S/COD`` placeholder are left out.  The stay is shown as unpadded
    hours and two-digit minutes; range 1 is 24 hours or more, else 2 (an
    open stay included).
    """
    lines = _primary_lines_with_attention(diagnoses, attentions, ["anio"])
    last = _last_diagnosis(lines, ["__att_anio"])
    adm = _observation_admissions(admissions, crosswalk)
    joined = _join_last(adm, last, "anio", "__att_anio").where(
        F.col("cod_diag_emer").isNotNull() & (F.col("cod_diag_emer") != C.NO_CODE))
    secs = elapsed_seconds(parse_dmy_hms("admemeadmfec", "admemeadmhor"),
                           parse_dmy_hms("admemealtadmfec", "admemealtadmhor"))
    joined = joined.withColumn("__s", secs)
    text = F.when(F.col("__s") >= 0, hours_minutes_text(F.col("__s"))).when(
        F.col("__s") < 0, F.concat(F.lit("-"), hours_minutes_text(-F.col("__s"))))
    band = F.when(F.col("__s") >= 86400, 1).otherwise(2)
    return _stay_select(joined, text, band)


def emergency_stays_any_diagnosis(admissions: DataFrame, attentions: DataFrame,
                                  diagnoses: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Draft stay report: any coded line of the month, padded hours, the other boundary.

    The diagnosis is the coded line (any ordinal, ``S/COD`` allowed) on the
    highest attention sequence of the admission's month.  Missing times
    count as midnight; hours are truncated to two decimals and shown padded
    to six digits; range 2 is 24 hours or less, else 1.
    """
    coded = diagnoses.where(F.col("diagcod").isNotNull()).select(*ATT_KEYS, "ateemesecnum", "diagcod")
    att = attentions.select(*[F.col(c).alias(f"__a_{c}") for c in ATT_KEYS + ["ateemesecnum"]],
                            F.col("periodo").alias("__att_periodo"))
    test = None
    for c in ATT_KEYS + ["ateemesecnum"]:
        t = coded[c] == att[f"__a_{c}"]
        test = t if test is None else test & t
    lines = coded.join(att, test, "inner").drop(*[f"__a_{c}" for c in ATT_KEYS + ["ateemesecnum"]])
    last = _last_diagnosis(lines, ["__att_periodo"])
    adm = _observation_admissions(admissions, crosswalk)
    joined = _join_last(adm, last, "periodo", "__att_periodo").where(
        F.col("cod_diag_emer").isNotNull())
    secs = elapsed_seconds(parse_dmy_hms("admemeadmfec", "admemeadmhor", default_midnight=True),
                           parse_dmy_hms("admemealtadmfec", "admemealtadmhor", default_midnight=True))
    # Hours truncated toward zero to two decimals, kept exact as a decimal.
    hours = (F.when(secs >= 0, F.floor(secs / 36)).otherwise(F.ceil(secs / 36))
             .cast("decimal(20,0)") / F.lit(100).cast("decimal(20,0)"))
    joined = joined.withColumn("__h", hours)
    whole = F.when(F.col("__h") >= 0, F.floor(F.col("__h"))).otherwise(F.ceil(F.col("__h")))
    minutes = F.round((F.abs(F.col("__h")) - F.abs(whole)) * 60, 0).cast("int")
    text = F.concat(F.when(F.col("__h") < 0, F.lit("-")).otherwise(F.lit("")),
                    pad_code(F.abs(whole).cast("long").cast("string")), F.lit(":"),
                    F.lpad(minutes.cast("string"), 2, "0"))
    text = F.when(F.col("__h").isNotNull(), text)
    band = F.when(F.col("__h") <= 24, 2).otherwise(1)
    return _stay_select(joined, text, band)


def emergency_attentions(attentions: DataFrame, admissions: DataFrame, movements: DataFrame,
                         diagnoses: DataFrame, crosswalk: DataFrame,
                         all_periods: bool = False) -> DataFrame:
    """Attentions of active admissions with primary diagnosis, priority and standard unit.

    Admissions and movements match within the attention's month, or in any
    month with ``all_periods`` (stays crossing a month end keep their
    admission).  Every join multiplies on duplicates.
    """
    att = attentions.where(F.col("ateemearehoscod") == C.AREA_EMERGENCY)
    adm = admissions.where(F.col("actmedestregcod") == C.ACTIVE).select(
        *[F.col(c).alias(f"__m_{c}") for c in ADM_KEYS + ["periodo"]],
        "actmedtipopacicod", "admemeemecod")
    test = None
    adm_keys = ADM_KEYS + ([] if all_periods else ["periodo"])
    att_keys = ATT_KEYS + ([] if all_periods else ["periodo"])
    for a, b in zip(att_keys, adm_keys):
        t = att[a] == adm[f"__m_{b}"]
        test = t if test is None else test & t
    j = att.join(adm, test, "inner").drop(*[f"__m_{c}" for c in ADM_KEYS + ["periodo"]])
    dx = diagnoses.where(F.col("ateemediagord") == "1").select(
        *[F.col(c).alias(f"__d_{c}") for c in ATT_KEYS + ["ateemesecnum"]],
        F.col("diagcod").alias("cod_diagnostico"))
    test = None
    for c in ATT_KEYS + ["ateemesecnum"]:
        t = j[c] == dx[f"__d_{c}"]
        test = t if test is None else test & t
    j = j.join(dx, test, "inner").drop(*[f"__d_{c}" for c in ATT_KEYS + ["ateemesecnum"]])
    mv = movements.select(*[F.col(c).alias(f"__v_{c}") for c in ADM_KEYS + ["periodo", "admemdsecnum"]],
                          F.col("admemdtopemecod").alias("cod_topico"))
    test = j["ateememovsecnum"] == mv["__v_admemdsecnum"]
    for a, b in zip(att_keys, adm_keys):
        test = test & (j[a] == mv[f"__v_{b}"])
    j = j.join(mv, test, "left").drop(*[f"__v_{c}" for c in ADM_KEYS + ["periodo", "admemdsecnum"]])
    xw = crosswalk.select(
        F.col("cod_centro").alias("__x_cen"), F.col("cod_topico").alias("__x_top"),
        F.col("cod_emergencia").alias("__x_eme"), "cod_estandar")
    test = ((j["ateemecenasicod"] == xw["__x_cen"]) & (j["cod_topico"] == xw["__x_top"]) &
            (j["admemeemecod"] == xw["__x_eme"]))
    j = j.join(xw, test, "left").drop("__x_cen", "__x_top", "__x_eme")
    return j.select(
        F.col("ateemeoricenasicod").alias("cod_oricentro"),
        F.col("ateemecenasicod").alias("cod_centro"), "anio", "periodo", "cod_topico",
        F.col("ateemeactmednum").alias("acto_med"), F.col("ateemefec").alias("fecha_aten"),
        F.col("ateemehor").alias("hora_aten"), F.col("actmedtipopacicod").alias("cod_tipo_paciente"),
        F.col("ateemepriatecod").alias("cod_prioridad"), "cod_diagnostico",
        F.col("admemeemecod").alias("cod_emergencia"), F.col("ateemesecnum").alias("secuen_aten"),
        F.col("ateemearehoscod").alias("cod_area"), "cod_estandar", "cod_tipdoc_paciente",
        "doc_paciente", "anio_edad", "sexo")


DEATH_COLUMNS = ["cod_oricentro", "cod_centro", "periodo", "anio", "cod_tip_doc",
                 "cod_tipo_paciente", "acto_med", "anio_def"]


def emergency_deaths(deaths: DataFrame, area: str = C.AREA_EMERGENCY,
                     active: str = C.ACTIVE) -> DataFrame:
    """Active death records of the emergency area, with warehouse column names.

    ``anio_def`` is the age in years at death, not a year.  The area and
    state tests reach the scan as pushed filters.
    """
    return (deaths.where((F.col("defarehoscod") == area) & (F.col("defestregcod") == active))
                  .select(F.col("deforicenasicod").alias("cod_oricentro"),
                          F.col("defcenasicod").alias("cod_centro"), "periodo", "anio",
                          F.col("deftipdocidenpercod").alias("cod_tip_doc"),
                          F.col("tipo_paciente").alias("cod_tipo_paciente"),
                          F.col("defactmednum").alias("acto_med"),
                          F.col("defanoedad").alias("anio_def")))


def stage_inpatient_diagnoses(diagnoses: DataFrame, attentions: DataFrame,
                              area: str = C.AREA_INPATIENT) -> DataFrame:
    """Primary diagnosis lines of inpatient attentions, filed under the attention's month.

    Lines join their attention on the four attention keys; a line whose
    attention is not an inpatient one or has no parseable date is not
    staged.  Repeated attentions count once (the earliest date); repeated
    lines are kept.  There is no record-state filter.
    """
    keys = ATT_KEYS + ["ateemesecnum"]
    att = attentions.where(F.col("ateemearehoscod") == area) \
                    .select(*keys, parse_dmy("ateemefec").alias("__day"))
    att = att.groupBy(*keys).agg(F.min("__day").alias("__day")).where(F.col("__day").isNotNull())
    att = att.select(*[F.col(k).alias(f"__a_{k}") for k in keys], "__day")
    lines = diagnoses.where(F.col("ateemediagord") == "1")
    joined = lines.join(att, [lines[k] == att[f"__a_{k}"] for k in keys], "inner")
    return joined.select(*keys, "diagcod", "ateemediagord",
                         F.date_format("__day", "yyyyMM").alias("periodo"),
                         F.date_format("__day", "yyyy").alias("anio"))
