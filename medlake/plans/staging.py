"""Staging loads: source rows widened with their shift, encounter and age details.

Staging keeps one output row per source row.  Lookups that could match
several rows (repeated shift lines, repeated attentions) are first reduced
to one row per key with a partial aggregate, so a join never multiplies
the staged rows, and the staged month comes from a date of the row itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlake import codes as C
from medlake.functions.codes import age_band, decode, life_stage
from medlake.functions.dates import age_parts, format_hour_minute, parse_dmy, period_of
from medlake.functions.text import concat_fields
from medlake.operators.groups import best_per_key
from medlake.operators.joins import pair_keys
from medlake.plans.appointments import SHIFT_KEY
from medlake.plans.chains import join_appointment, join_patient, join_shift


PATIENT_COLUMNS = {"pertipdocidencod": "cod_tipdoc_paciente", "pertipoparecod": "cod_tipo_parentesco",
                   "percenasiadscod": "cas_persona"}
SHIFT_COLUMNS = {"propertipoprogperscod": "cod_tipo_programacion", "properprohortot": "horas_programadas",
                 "estprogcitcod": "cod_estado_programacion", "motsusprogcod": "cod_motivo_suspension"}


def _details(day: str) -> list:
    """Shift and patient details, with the age in years and months on ``day``."""
    years, months, _ = age_parts("pernacfec", day)
    return [*[F.col(c).alias(n) for c, n in {**SHIFT_COLUMNS, **PATIENT_COLUMNS}.items()],
            years.alias("edad_anios"), months.alias("edad_meses")]


def stage_appointments(appointments: DataFrame, shifts: DataFrame, persons: DataFrame) -> DataFrame:
    """Appointments by appointment date with their shift's programme and their patient.

    The stored age stays; ``edad_anios`` and ``edad_meses`` are those of the person's
    birth date.  Appointments without a matching shift or person keep NULL details.
    """
    joined = join_patient(join_shift(appointments, shifts, SHIFT_KEY), persons, "doc_paciente")
    return joined.select(*appointments.columns, *_details("fecha_cita"),
                         decode("cod_tipo_paciente", C.PATIENT_TYPE_LABELS).alias("tipo_paciente"))


def analysis_date(basis: str = "request") -> F.Column:
    """The date a no-show analysis files an appointment under.

    ``creation``: the creation day.  ``request``: the request date repaired,
    that is the creation day when the request is missing, the ``0001-01-01``
    sentinel or earlier than the creation.
    """
    created = F.to_date("fecha_creacion")
    if basis == "creation":
        return created
    if basis != "request":
        raise ValueError("basis is 'creation' or 'request'")
    req = F.col("fecha_solicitud")
    bad = req.isNull() | (req == F.lit(C.SENTINEL_DATE).cast("date")) | (req < created)
    return F.when(bad, created).otherwise(req)


def stage_noshow_appointments(appointments: DataFrame, basis: str = "request") -> DataFrame:
    """Appointments with ``fecha_analisis`` and the month taken from it, not from the appointment."""
    dated = appointments.withColumn("fecha_analisis", analysis_date(basis))
    anio, periodo = period_of(F.col("fecha_analisis"))
    data_cols = [c for c in appointments.columns if c not in ("anio", "periodo")]
    return (dated.where(F.col("fecha_analisis").isNotNull())
                 .select(*data_cols, "fecha_analisis",
                         (F.col("cod_estado_cita") == C.APPOINTMENT_ATTENDED).cast("int")
                         .alias("atendida"), anio.alias("anio"), periodo.alias("periodo")))


def stage_visits(visits: DataFrame, appointments: DataFrame, shifts: DataFrame, persons: DataFrame) -> DataFrame:
    """Physician visits with their appointment, shift, patient and age details, in the visit's month.

    One row per visit row.  The shift is that of the visit's appointment; visits without
    an appointment, shift or person keep NULL details.  ``turno`` keeps its dash then.
    """
    v = join_appointment(visits, appointments)
    v = join_patient(join_shift(v, shifts, [f"__c_{c}" for c in SHIFT_KEY], looked_up=True), persons, "doc_paciente")
    start, end = format_hour_minute("__s_properturhorini"), format_hour_minute("__s_properturhorfin")
    return v.select(*[c for c in visits.columns if c not in ("anio", "periodo")],
                    F.col("__c_cod_area").alias("cod_area"),
                    F.col("__c_cod_tipdoc_medico").alias("cod_tipdoc_medico"),
                    F.col("__c_fecha_solicitud").alias("fecha_solicitud"),
                    F.col("__c_fecha_cita").alias("fecha_cita"), start.alias("horaini"), end.alias("horafin"),
                    concat_fields([start, end], "-").alias("turno"), *_details("fecha_atencion"),
                    age_band("anio_edad").alias("edad_clasificado"),
                    life_stage("anio_edad").alias("etapa_vida"),
                    decode("sexo", C.SEX_LABELS).alias("sexo_desc"),
                    *[c.alias(n) for c, n in zip(period_of(F.col("fecha_atencion")), ("anio", "periodo"))])


ATT_KEYS = ["ateemeoricenasicod", "ateemecenasicod", "ateemeactmednum", "ateemesecnum"]


def stage_emergency_encounters(diagnoses: DataFrame, attentions: DataFrame,
                               admissions: DataFrame) -> DataFrame:
    """Each emergency diagnosis line with its attention date and its admission's attributes.

    Lines whose attention is unknown or undated have no month and are not
    staged; repeated attentions count once.
    """
    att = best_per_key(attentions.select(*ATT_KEYS, "ateemefec", "ateemehor", "ateemepriatecod"),
                       ATT_KEYS, ["ateemefec", "ateemehor", "ateemepriatecod"],
                       ["ateemefec", "ateemehor", "ateemepriatecod"])
    att = att.select(*[F.col(c).alias(f"__a_{c}") for c in ATT_KEYS], "ateemefec", "ateemehor",
                     "ateemepriatecod")
    lines = diagnoses.join(att, pair_keys(diagnoses, att, [(c, f"__a_{c}") for c in ATT_KEYS]),
                           "left").drop(*[f"__a_{c}" for c in ATT_KEYS])
    adm_cols = ["admemeoricenasicod", "admemecenasicod", "admemeactmednum"]
    adm = admissions.select(*[F.col(c).alias(f"__m_{c}") for c in adm_cols], "admemeemecod",
                            "admemetopemecod", "actmedtipopacicod", "actmedtipsegcod",
                            "actmedarehoscod", "actmedservhoscod", "actmedestregcod")
    j = lines.join(adm, pair_keys(lines, adm, [(a, f"__m_{m}") for a, m in zip(ATT_KEYS, adm_cols)]),
                   "left").drop(*[f"__m_{c}" for c in adm_cols])
    day = parse_dmy("ateemefec")
    return j.where(day.isNotNull()).select(*diagnoses.columns, day.alias("fecha_atencion"),
                    F.col("ateemehor").alias("hora_atencion"),
                    F.col("ateemepriatecod").alias("cod_prioridad"),
                    F.col("admemeemecod").alias("cod_emergencia"),
                    F.col("admemetopemecod").alias("cod_topico"),
                    F.col("actmedtipopacicod").alias("cod_tipo_paciente"),
                    F.col("actmedtipsegcod").alias("cod_tipo_seguro"),
                    F.col("actmedarehoscod").alias("cod_area"),
                    F.col("actmedservhoscod").alias("cod_servicio"),
                    F.col("actmedestregcod").alias("cod_estado_registro"),
                    *[c.alias(n) for c, n in zip(period_of(day), ("anio", "periodo"))])


PROFESSIONAL = ["tipdocidenpercod", "perasisdocidennum"]


def widen_registrations(staff: DataFrame, fields=("grupocupcod", "perasisprocolcod"), width: int = 3) -> DataFrame:
    """One row per professional with the first ``width`` registrations as columns ``<field>_<n>``.

    Registrations are the professional's distinct (group, licence) pairs in field
    order, NULLs last.  The columns depend on ``width`` alone, never on the data:
    ``registros`` counts all registrations and ``otros`` lists those beyond the columns.
    """
    ordered = F.struct(*[part for f in fields for part in (F.col(f).isNull().alias(f"no_{f}"), F.col(f))])
    people = staff.groupBy(*PROFESSIONAL).agg(F.sort_array(F.collect_set(ordered)).alias("all"))
    numbered = [F.get("all", F.lit(n))[f].alias(f"{f}_{n + 1}") for n in range(width) for f in fields]
    others = F.transform(F.slice("all", width + 1, F.greatest(F.size("all") - width, F.lit(0))),
                         lambda r: F.struct(*[r[f].alias(f) for f in fields]))
    return people.select(*PROFESSIONAL, F.size("all").alias("registros"), *numbered, others.alias("otros"))


def registry_lookup(shifts: DataFrame, staff: DataFrame) -> DataFrame:
    """Look up every professional of the shifts in the staff registry; one row per professional."""
    asked = shifts.select(*PROFESSIONAL).where(
        F.col("tipdocidenpercod").isNotNull() & F.col("perasisdocidennum").isNotNull()).distinct()
    known = staff.select(*[F.col(c).alias(f"__r_{c}") for c in PROFESSIONAL]).distinct() \
                 .withColumn("__found", F.lit(True))
    found = asked.join(known, pair_keys(asked, known, [(c, f"__r_{c}") for c in PROFESSIONAL]),
                       "left")
    return found.select(*PROFESSIONAL, F.col("__found").isNull().alias("error"))


def status_counts(results: DataFrame, error_col: str = "error") -> DataFrame:
    """Total, successful and failed records of a lookup run."""
    failed = F.col(error_col)
    return results.agg(F.count(F.lit(1)).alias("total"),
                       F.count_if(~failed).alias("successful"),
                       F.count_if(failed).alias("failed"))


def stage_schedules(shifts: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Staff shift lines dated in ``[start, end)``, filed under the month of the shift date.

    Without a bound the range is open on that side.

    The range tests the bare date column, so it reaches the scan as a
    pushed filter.
    """
    day = F.col("properfec")
    rows = shifts
    if start is not None:
        rows = rows.where(day >= F.lit(start).cast("date"))
    if end is not None:
        rows = rows.where(day < F.lit(end).cast("date"))
    anio, periodo = period_of(day)
    return rows.select(*[c for c in shifts.columns if c not in ("anio", "periodo")],
                       anio.alias("anio"), periodo.alias("periodo"))
