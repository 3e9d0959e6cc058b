"""Appointments: waiting time, bands, date quality and shift attendance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlake import codes as C
from medlake.functions.codes import age_band, decode, in_codes, life_stage, wait_band
from medlake.functions.dates import format_day, format_hour_minute
from medlake.operators.joins import apply_crosswalk
from medlake.operators.groups import count_per_key

SHIFT_KEY = ["cod_oricentro", "cod_centro", "cod_area", "cod_servicio", "cod_actividad",
             "cod_subactividad", "cod_tipdoc_medico", "cod_doc_medico", "fecha_cita",
             "horaini", "horafin"]
ACTIVITY_KEYS = [("cod_actividad", "cod_actividad"), ("cod_subactividad", "cod_subactividad"),
                 ("cod_servicio", "cod_servicio")]
STANDARD_CODES = ["cod_especialidad", "cod_subespecialidad", "cod_agrupador", "cod_variable"]
WAIT_COLUMNS = [
    "anio", "periodo", "cod_oricentro", "cod_centro", "acto_med", "cod_area", "cod_servicio",
    "cod_actividad", "cod_subactividad", "cod_paciente", "cod_especialidad",
    "cod_subespecialidad", "cod_agrupador", "cod_variable", "cod_estado", "cod_tipo_cita",
    "doc_paciente", "sexo", "fecha_solicitud", "fecha_creacion", "fecha_cita", "diferimiento",
    "dif_clasificado", "anio_edad", "edad_clasificado", "flag_calidad", "num_citas",
]


def wait_columns(requested: str = "fecha_solicitud", created: str = "fecha_creacion",
                 appointment: str = "fecha_cita") -> dict:
    """Days waited, wait band and date-quality flag, compared on dates.

    The wait starts on the creation date when the request date is missing
    (the ``0001-01-01`` sentinel) or precedes creation, else on the request
    date.  It can be negative, and it is NULL when the request is NULL.
    """
    req = F.col(requested)
    cre = F.to_date(F.col(created))
    app = F.col(appointment)
    sentinel = req == F.lit(C.SENTINEL_DATE).cast("date")
    start = F.when(sentinel | (req < cre), cre).otherwise(req)
    days = F.datediff(app, start)
    flag = (F.when(sentinel, "2")
            .when(req < cre, "3")
            .when((app < req) & (app < cre), "4")
            .when((app < req) & (app > cre), "5")
            .when(app == req, "6")
            .otherwise("1"))
    return {"diferimiento": days.cast("int"), "dif_clasificado": wait_band(days),
            "flag_calidad": flag}


def appointment_waits(appointments: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Monthly appointment fact with waits, bands, quality flag and standard codes."""
    mapped = apply_crosswalk(appointments, crosswalk, ACTIVITY_KEYS, STANDARD_CODES)
    waits = wait_columns()
    return mapped.select(
        "anio", "periodo", "cod_oricentro", "cod_centro", "acto_med", "cod_area", "cod_servicio",
        "cod_actividad", "cod_subactividad", F.col("cod_tipo_paciente").alias("cod_paciente"),
        *STANDARD_CODES, F.col("cod_estado_cita").alias("cod_estado"), "cod_tipo_cita",
        "doc_paciente", "sexo", "fecha_solicitud", "fecha_creacion", "fecha_cita",
        waits["diferimiento"].alias("diferimiento"),
        waits["dif_clasificado"].alias("dif_clasificado"),
        "anio_edad", age_band("anio_edad").alias("edad_clasificado"),
        waits["flag_calidad"].alias("flag_calidad"),
        F.lit(1).cast("int").alias("num_citas"))


def booked_consultations(appointments: DataFrame, origins=C.MAIN_ORIGINS,
                         activity: str = C.ACTIVITY_CONSULTATION) -> DataFrame:
    """Booked medical consultations of the main care origins, any state."""
    return appointments.where(in_codes("cod_oricentro", origins) &
                              (F.col("cod_actividad") == activity)).select(
        "anio", "periodo", "cod_oricentro", "cod_centro", "acto_med", "cod_servicio",
        "cod_actividad", "cod_subactividad", "cod_doc_medico", "doc_paciente",
        "fecha_solicitud", "fecha_cita", "cod_estado_cita", "cod_tipo_cita")


def attended_per_shift(appointments: DataFrame, activities=(C.ACTIVITY_CONSULTATION,),
                       extra_filter=None) -> DataFrame:
    """Attended appointments per 11-column shift key (``ate``); NULLs group together."""
    attended = appointments.where((F.col("cod_estado_cita") == C.APPOINTMENT_ATTENDED) &
                                  F.col("cod_actividad").isin(list(activities)))
    if extra_filter is not None:
        attended = attended.where(extra_filter)
    counted = count_per_key(attended, SHIFT_KEY, "ate")
    return counted.select(*SHIFT_KEY, F.col("ate").cast("int").alias("ate"))


def life_stages(appointments: DataFrame) -> DataFrame:
    """Life stage of each appointment's patient from the stored age."""
    return appointments.select("cod_oricentro", "acto_med", "anio_edad",
                               life_stage("anio_edad").alias("grupo_etario"))


def decode_labels(appointments: DataFrame) -> DataFrame:
    """Readable sex and patient-type labels (exact code match, else NULL)."""
    return appointments.select("cod_oricentro", "acto_med",
                               decode("sexo", C.SEX_LABELS).alias("sexo_desc"),
                               decode("cod_tipo_paciente", C.PATIENT_TYPE_LABELS)
                               .alias("tipo_paciente_desc"))


def report_datetimes(appointments: DataFrame) -> DataFrame:
    """Report-ready date and time texts of appointments."""
    return appointments.select(
        "cod_oricentro", "acto_med",
        format_day("fecha_cita").alias("fecha_cita_txt"),
        format_hour_minute("horaini").alias("hora_inicio_txt"),
        format_hour_minute("horafin").alias("hora_fin_txt"),
        F.to_date("fecha_creacion").alias("creacion_dia"))
