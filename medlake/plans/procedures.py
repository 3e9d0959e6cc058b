"""Procedures done outside the operating theatre: staging, the yearly report and an audit.

Encounters carry their procedure headers and lines as nested lists, so opening them
needs no join; only the patient, appointment and shift of an encounter are looked up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlake import codes as C
from medlake.functions.codes import decode, in_codes
from medlake.functions.dates import age_parts, format_day, format_hour_minute, period_of
from medlake.functions.text import clean_free_text, concat_fields
from medlake.operators.joins import anti_join
from medlake.plans.appointments import SHIFT_KEY
from medlake.plans.chains import encounter_patients, join_appointment, join_shift

_ENCOUNTER = ["oricenasicod", "cenasicod", "actmednum"]
#: Columns that the procedures of all care settings share.
PROCEDURE_COLUMNS = [
    "cod_oricentro", "cod_centro", "anio", "periodo", "cod_area", "cod_servicio", "cod_tipdoc_medico",
    "dni_medico", "cod_tipdoc_paciente", "doc_paciente", "anio_edad", "sexo", "cod_tipo_seguro",
    "cod_tipo_parentesco", "cod_tipo_paciente", "fecha_solicitud", "fecha_atencion", "acto_med",
    "cod_procedimiento", "procedimiento", "listado", "cantidad", "cas_adscripcion", "cod_actividad",
    "cod_subactividad", "horaini", "horafin", "turno", "cod_gravidez",
]


def _with_chains(rows: DataFrame, appointments: DataFrame, shifts: DataFrame, day: str) -> DataFrame:
    """Add the appointment, shift, age and the columns named alike in every setting."""
    linked = join_appointment(rows, appointments, _ENCOUNTER)
    linked = join_shift(linked, shifts, [f"__c_{c}" for c in SHIFT_KEY], looked_up=True)
    years, months, days = age_parts("pernacfec", day)
    anio, periodo = period_of(F.col(day))
    start, end = format_hour_minute("__s_properturhorini"), format_hour_minute("__s_properturhorfin")
    return linked.withColumns({
        "cod_oricentro": F.col("oricenasicod"), "cod_centro": F.col("cenasicod"), "anio": anio,
        "periodo": periodo, "cod_tipdoc_paciente": F.col("pertipdocidencod"),
        "doc_paciente": F.col("perdocidennum"), "anio_edad": years, "edad_meses": months, "edad_dias": days,
        "sexo": decode("persexocod", C.SEX_LABELS), "cod_tipo_seguro": F.col("actmedtipsegcod"),
        "cod_tipo_parentesco": F.col("pertipoparecod"), "cod_tipo_paciente": F.col("actmedtipopacicod"),
        "fecha_solicitud": F.col("__c_fecha_solicitud"), "fecha_atencion": F.col(day),
        "acto_med": F.col("actmednum"), "cas_adscripcion": F.col("percenasiadscod"),
        "cod_actividad": F.col("__c_cod_actividad"), "cod_subactividad": F.col("__c_cod_subactividad"),
        "horaini": start, "horafin": end, "turno": concat_fields([start, end], "-"),
        "cod_gravidez": F.col("actmedestgrav")})


def _outpatient_lines(encounters: DataFrame, persons: DataFrame, appointments: DataFrame,
                      shifts: DataFrame) -> DataFrame:
    patients = encounter_patients(encounters, persons, ["procedures"])
    heads = patients.select("*", F.explode("procedures").alias("__h")).drop("procedures").where(
        (F.col("__h.atenproestregcod") == C.ACTIVE) & in_codes("__h.atenproarehoscod", C.PROCEDURE_AREAS))
    lines = heads.select("*", F.explode("__h.lines").alias("__l")).withColumns({
        "cod_area": F.col("__h.atenproarehoscod"), "cod_servicio": F.col("__h.atenproservhoscod"),
        "cod_tipdoc_medico": F.col("__h.atenprotipdocidenpercod"),
        "dni_medico": F.col("__h.atenproperasisdocidennum"), "__day": F.col("__h.atenproproperfec"),
        "cod_procedimiento": F.col("__l.atenprcpscod"), "procedimiento": clean_free_text("__l.cpsdes"),
        "listado": F.col("__l.cpslistado"), "cantidad": F.col("__l.atenprdcant"),
        "cod_tipo_enfermedad": F.col("__l.atenprdtipenf"), "observacion": clean_free_text("__l.atenprdobs"),
        "fecha_registro": F.col("__l.atenprdcrefec")}).drop("__h", "__l")
    return _with_chains(lines, appointments, shifts, "__day")


def stage_outpatient_procedures(encounters: DataFrame, persons: DataFrame, appointments: DataFrame,
                                shifts: DataFrame) -> DataFrame:
    """Each procedure line of an active outpatient header, filed under the month it was done.

    Repeated lines stay.  Encounters without a person, appointment or shift keep NULL
    details; headers without lines or in another area give no row.
    """
    return _outpatient_lines(encounters, persons, appointments, shifts).select(
        *PROCEDURE_COLUMNS, "cod_tipo_enfermedad", "fecha_registro")


def stage_ward_procedures(encounters: DataFrame, persons: DataFrame, appointments: DataFrame,
                          shifts: DataFrame, areas: Sequence[str] = (C.AREA_EMERGENCY, C.AREA_INPATIENT)
                          ) -> DataFrame:
    """Active emergency and inpatient procedure headers with each of their lines.

    A header without lines gives one row without a procedure.
    """
    patients = encounter_patients(encounters, persons, ["ward_procedures"])
    heads = patients.select("*", F.explode("ward_procedures").alias("__h")).drop("ward_procedures").where(
        (F.col("__h.ateproestregcod") == C.ACTIVE) & in_codes("__h.ateproarehoscod", areas))
    lines = heads.select("*", F.explode_outer("__h.lines").alias("__l")).withColumns({
        "secuencia": F.col("__h.atepronumsec"), "cod_area": F.col("__h.ateproarehoscod"),
        "cod_servicio": F.col("__h.ateproservhoscod"), "cod_tipdoc_medico": F.col("__h.ateprotipdocidenpercod"),
        "dni_medico": F.col("__h.ateproperasisdocidennum"), "__day": F.col("__h.ateproproperfec"),
        "cod_procedimiento": F.col("__l.ateprcpscod"), "procedimiento": clean_free_text("__l.cpsdes"),
        "listado": F.col("__l.cpslistado"), "cantidad": F.col("__l.ateprdcant")}).drop("__h", "__l")
    return _with_chains(lines, appointments, shifts, "__day").select(*PROCEDURE_COLUMNS, "secuencia")


def procedure_report(encounters: DataFrame, persons: DataFrame, appointments: DataFrame, shifts: DataFrame,
                     year: str | None = None) -> DataFrame:
    """Outpatient procedures as a report: names, labels, age to the day and notes on one line.

    All years, or one (``yyyy``).
    """
    lines = _outpatient_lines(encounters, persons, appointments, shifts)
    if year is not None:
        lines = lines.where(F.col("anio") == year)
    return lines.select(
        "anio", "periodo", "cod_area", "cod_centro", "cod_servicio", "dni_medico",
        F.col("doc_paciente").alias("dni"),
        F.trim(concat_fields(["perapepatdes", "perapematdes", "perprinomdes"], " ")).alias("paciente"),
        F.col("anio_edad").alias("edad_anios"), "edad_meses", "edad_dias", "sexo", "cod_tipo_seguro",
        decode("cod_tipo_paciente", C.PATIENT_TYPE_LABELS).alias("tipo_paciente"),
        format_day("fecha_solicitud").alias("fecha_solicitud"),
        format_day("fecha_atencion").alias("fecha_atencion"), "acto_med", "cod_procedimiento",
        "procedimiento", "cantidad", "cas_adscripcion", "cod_actividad", "cod_subactividad", "horaini",
        "horafin", "turno", decode("cod_gravidez", C.PREGNANCY_LABELS).alias("gravidez"),
        decode("cod_tipo_enfermedad", C.INFECTION_LABELS).alias("estado_paciente"),
        format_day("fecha_registro").alias("fecha_registro"),
        format_hour_minute("fecha_registro").alias("hora_registro"), "observacion")


def procedures_outside_theatre(outpatient: DataFrame, ward: DataFrame, surgeries: DataFrame,
                               activities: Sequence[str] = C.AUDITED_ACTIVITIES) -> DataFrame:
    """Audited procedures that no theatre record confirms for the same patient, code and day.

    Takes the staged outpatient and ward procedures and the staged surgeries; only a
    surgery with a room counts as a theatre record.  ``activities`` restricts the outpatient
    procedures; ward procedures have no appointment and so no activity.  A procedure
    without a patient document can't be confirmed, so it is listed.
    """
    booked = outpatient.where(in_codes("cod_actividad", activities))
    done = booked.select(*PROCEDURE_COLUMNS).unionByName(ward.select(*PROCEDURE_COLUMNS))
    done = done.where(F.col("listado") == C.LISTED)
    theatre = surgeries.where(F.col("cod_sala").isNotNull())
    return anti_join(done, theatre, [("doc_paciente", "doc_paciente"), ("cod_procedimiento", "cod_procedimiento"),
                                     ("fecha_atencion", "fecha_operacion")]).drop("listado")
