"""Dental visits: staging from appointments with their dental record, and the fact.

A dental visit is an appointment whose encounter was attended and that has
a dental attention record.  It is filed under the month of the dental
attention, while the patient's age is taken at the appointment date.  The
appointment, encounter, shift and person lookups are reduced to one row
per key first; every dental record gives one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlake import codes as C
from medlake.functions.codes import decode
from medlake.functions.dates import age_parts, format_day, format_hour_minute, period_of
from medlake.functions.text import concat_fields
from medlake.operators.groups import best_per_key
from medlake.operators.joins import apply_crosswalk, join_primary_detail, pair_keys
from medlake.plans.appointments import ACTIVITY_KEYS, SHIFT_KEY
from medlake.plans.chains import ENCOUNTER, join_patient, join_shift
from medlake.plans.outpatient import diagnoses_of_active_visits

#: Encounter attendance flag of an attended encounter.
ENCOUNTER_ATTENDED = "1"
#: Standard codes added to the dental fact.
STANDARD_COLUMNS = ["cod_especialidad", "especialidad", "cod_subespecialidad", "subespecialidad",
                    "cod_agrupador", "agrupador", "cod_variable", "variable"]


def stage_dental_visits(appointments: DataFrame, encounters: DataFrame, dental: DataFrame,
                        shifts: DataFrame, persons: DataFrame) -> DataFrame:
    """Appointments joined to their attended encounter and dental records, with shift and patient.

    ``encounters`` has the encounter key, ``actmedate``, ``doc_paciente``,
    ``cod_tipo_seguro`` and ``cod_tipo_paciente``; ``dental`` has the
    encounter key, ``fecha_hora_atencion``, ``cod_cpms``,
    ``cod_tipo_consulta`` and ``cod_result_atencion``.  There is no
    record-state filter.
    """
    appt_cols = [c for c in SHIFT_KEY if c not in ENCOUNTER] + ["fecha_solicitud"]
    appt = best_per_key(appointments.select(*ENCOUNTER, *appt_cols), ENCOUNTER, appt_cols,
                        appt_cols)
    enc_cols = ["doc_paciente", "cod_tipo_seguro", "cod_tipo_paciente"]
    enc = best_per_key(encounters.where(F.col("actmedate") == ENCOUNTER_ATTENDED),
                       ENCOUNTER, enc_cols, enc_cols)
    enc = enc.select(*[F.col(c).alias(f"__k_{c}") for c in ENCOUNTER], *enc_cols)
    a = appt.join(enc, pair_keys(appt, enc, [(c, f"__k_{c}") for c in ENCOUNTER]), "inner")
    z = dental.select(*[F.col(c).alias(f"__z_{c}") for c in ENCOUNTER], "fecha_hora_atencion",
                      "cod_cpms", "cod_tipo_consulta", "cod_result_atencion")
    a = a.join(z, pair_keys(a, z, [(c, f"__z_{c}") for c in ENCOUNTER]), "inner")
    a = join_shift(a, shifts, SHIFT_KEY)
    a = join_patient(a, persons, "doc_paciente")
    years, months, _ = age_parts("pernacfec", "fecha_cita")
    anio, periodo = period_of(F.col("fecha_hora_atencion"))
    start, end = format_hour_minute("horaini"), format_hour_minute("horafin")
    return a.select(
        "cod_oricentro", "cod_centro", periodo.alias("periodo"), anio.alias("anio"),
        format_hour_minute("fecha_hora_atencion").alias("hora_aten"), "cod_area", "cod_servicio",
        "cod_actividad", "cod_subactividad", "cod_cpms", "cod_tipdoc_medico",
        F.col("cod_doc_medico").alias("dni_medico"),
        format_day("fecha_hora_atencion").alias("fecha_atencion"),
        F.col("pertipdocidencod").alias("cod_tipdoc_paciente"), "doc_paciente",
        years.alias("anio_edad"), months.alias("meses"),
        decode("persexocod", C.SEX_LABELS).alias("sexo"),
        F.col("cod_tipo_seguro").alias("cod_tip_seguro"),
        F.col("pertipoparecod").alias("cod_tipo_parentesco"), "cod_tipo_paciente",
        format_day("fecha_solicitud").alias("fecha_solic"),
        format_day("fecha_cita").alias("fecha_cita"), "acto_med", "cod_tipo_consulta",
        "cod_result_atencion", F.col("percenasiadscod").alias("cas_adscripcion"),
        F.col("properprohortot").alias("total_horas"), start.alias("horaini"),
        end.alias("horafin"), concat_fields([start, end], "-").alias("turno"),
        F.col("propertipoprogperscod").alias("cod_tip_programacion_pers"),
        F.col("estprogcitcod").alias("cod_estado_programacion"),
        F.col("motsusprogcod").alias("cod_motivo_suspension"))


def dental_visits(staged: DataFrame, diagnoses: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Staged dental visits with their primary diagnosis of the month and standard codes.

    Left joins: a visit without a primary line or an unmapped activity keeps
    NULLs; a key mapped twice in the crosswalk gives two rows.
    """
    with_diag = join_primary_detail(
        staged, diagnoses,
        [("cod_oricentro", "atenamboricenasicod"), ("cod_centro", "atenambcenasicod"),
         ("acto_med", "atenambnum"), ("periodo", "periodo")],
        F.col("atenambdiagord") == 1, [("diagcod", "diagcod")])
    return apply_crosswalk(with_diag, crosswalk, ACTIVITY_KEYS, STANDARD_COLUMNS)


#: Names of the staged diagnosis columns, in the order of the diagnosis table.
DIAGNOSIS_NAMES = ("atenodooricenasicod", "atenodocenasicod", "atenodonum", "diagcod", "atenododiagord", "tipodiagcod")


def dental_diagnoses(visits: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Diagnosis lines of active dental visits (see :func:`medlake.plans.outpatient.diagnoses_of_active_visits`)."""
    return diagnoses_of_active_visits(diagnoses, visits, DIAGNOSIS_NAMES)
