"""Non-physician outpatient visits: staging with their chains, and the fact with its diagnosis.

A non-physician visit is linked to its appointment by encounter (origin,
centre, number), the appointment to its staff shift by the 11-column shift
key, and the patient to the person master by identity document.  Every
lookup is first reduced to one row per key with an aggregate, so the
staging keeps exactly one row per active visit however the sources repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlake import codes as C
from medlake.functions.codes import decode
from medlake.functions.dates import age_parts, format_day, format_hour_minute, period_of
from medlake.functions.text import concat_fields
from medlake.operators.joins import join_primary_detail
from medlake.plans.appointments import SHIFT_KEY
from medlake.plans.chains import join_appointment, join_patient, join_shift
from medlake.plans.outpatient import diagnoses_of_active_visits

VISIT_COLUMNS = [
    "cod_oricentro", "cod_centro", "periodo", "anio", "hora_aten", "cod_area", "cod_servicio",
    "cod_actividad", "cod_subactividad", "cod_tipdoc_medico", "dni_medico", "fecha_atencion",
    "doc_paciente", "anio_edad", "meses", "sexo", "cod_tipo_seguro", "cod_tipo_parentesco",
    "fecha_solic", "fecha_cita", "cod_tipo_paciente", "acto_med", "cas_adscripcion", "horaini",
    "horafin", "turno", "cod_tip_programacion_pers", "pertenece", "cod_tipdoc_paciente",
    "cod_estado_programacion", "cod_motivo_suspension",
]


def stage_nonmedical_visits(visits: DataFrame, appointments: DataFrame, shifts: DataFrame,
                            persons: DataFrame) -> DataFrame:
    """Active non-physician visits by visit date with appointment, shift and patient details.

    Age is in completed years and remaining months at the visit date from
    the person's birth date; ``pertenece`` is ``'EPS'`` for visits covered
    by the insurer code ``'2'``.  Visits without an appointment, shift or
    person keep NULL details.
    """
    active = visits.where(F.col("cod_estado_registro") == C.ACTIVE)
    v = join_appointment(active, appointments)
    v = join_shift(v, shifts, [f"__c_{c}" for c in SHIFT_KEY], looked_up=True)
    v = join_patient(v, persons, "doc_paciente")
    years, months, _ = age_parts("pernacfec", "fecha_atencion")
    anio, periodo = period_of(F.col("fecha_atencion"))
    start, end = format_hour_minute("__c_horaini"), format_hour_minute("__c_horafin")
    return v.select(
        "cod_oricentro", "cod_centro", periodo.alias("periodo"), anio.alias("anio"),
        format_hour_minute("hora_atencion").alias("hora_aten"), "cod_area", "cod_servicio",
        "cod_actividad", "cod_subactividad", "cod_tipdoc_medico", "dni_medico",
        format_day("fecha_atencion").alias("fecha_atencion"), "doc_paciente",
        years.alias("anio_edad"), months.alias("meses"),
        decode("persexocod", C.SEX_LABELS).alias("sexo"), "cod_tipo_seguro",
        F.col("pertipoparecod").alias("cod_tipo_parentesco"),
        format_day("__c_fecha_solicitud").alias("fecha_solic"),
        format_day("__c_fecha_cita").alias("fecha_cita"), "cod_tipo_paciente", "acto_med",
        F.col("percenasiadscod").alias("cas_adscripcion"), start.alias("horaini"),
        end.alias("horafin"), concat_fields([start, end], "-").alias("turno"),
        F.col("propertipoprogperscod").alias("cod_tip_programacion_pers"),
        decode("cod_eps", C.INSURER_LABELS).alias("pertenece"),
        F.col("pertipdocidencod").alias("cod_tipdoc_paciente"),
        F.col("estprogcitcod").alias("cod_estado_programacion"),
        F.col("motsusprogcod").alias("cod_motivo_suspension"))


def nonmedical_visits(staged: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Staged non-physician visits with their primary diagnosis (ordinal 1), in the same month.

    A visit without a primary line keeps NULL codes; a visit with two
    primary lines appears twice, as in the source.
    """
    return join_primary_detail(
        staged, diagnoses,
        [("cod_oricentro", "atenamboricenasicod"), ("cod_centro", "atenambcenasicod"),
         ("acto_med", "atenambnum"), ("periodo", "periodo")],
        F.col("atenambdiagord") == 1,
        [("diagcod", "diagcod")])


#: Names of the staged diagnosis columns, in the order of the diagnosis table.
DIAGNOSIS_NAMES = ("atenomoricenasicod", "atenomcenasicod", "atenomactmednum", "atenmddiagcod", "atenmddiagord", "atenmdtipodiagcod")


def nonmedical_diagnoses(visits: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Diagnosis lines of active non-physician visits (see :func:`medlake.plans.outpatient.diagnoses_of_active_visits`)."""
    return diagnoses_of_active_visits(diagnoses, visits, DIAGNOSIS_NAMES)
