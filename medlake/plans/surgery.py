"""Operating theatre: operated procedures, suspended requests, request copies and monthly indicators.

A surgery request holds its diagnoses, procedures, reports and anaesthesia as nested
lists, so all but the patient is found without a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from medlake import codes as C
from medlake.functions.codes import decode
from medlake.functions.dates import age_parts, format_hour_minute, period_of
from medlake.operators.joins import pair_keys
from medlake.plans.chains import encounter_patients

_REQUEST_ENCOUNTER = ["solopeoricenasicod", "solopecenasicod", "solopeactmednum"]


def _with_patient(rows: DataFrame, encounters: DataFrame, persons: DataFrame) -> DataFrame:
    """Add the patient of each request's encounter, NULL without one."""
    who = encounter_patients(encounters, persons, [])
    keys = ["oricenasicod", "cenasicod", "actmednum"]
    return rows.join(who, pair_keys(rows, who, list(zip(_REQUEST_ENCOUNTER, keys))), "left")


def _patient_columns(day: str) -> list[Column]:
    return [F.col("pertipdocidencod").alias("cod_tipdoc_paciente"), F.col("perdocidennum").alias("doc_paciente"),
            age_parts("pernacfec", day)[0].alias("anio_edad"), decode("persexocod", C.SEX_LABELS).alias("sexo"),
            F.col("actmedtipsegcod").alias("cod_tipo_seguro"), F.col("pertipoparecod").alias("cod_tipo_parentesco"),
            F.col("actmedtipopacicod").alias("cod_tipo_paciente"), F.col("percenasiadscod").alias("cas_adscripcion")]


def stage_surgeries(requests: DataFrame, encounters: DataFrame, persons: DataFrame) -> DataFrame:
    """Each operated procedure with its first surgeon, anaesthesia, complexity and times.

    Filed under the month of the operation; reports without a date or procedures give no
    row.  Void anaesthesia entries are left out; a request with two valid ones gives each
    procedure twice, as every entry has its own times.  Times that the anaesthesia entry
    lacks come from the report.
    """
    reports = requests.select("*", F.explode("reports").alias("__r")).where("__r.infopefec is not null")
    done = reports.select("*", F.explode("__r.procedures").alias("__p"))
    first = F.filter("__r.surgeons", lambda s: s["infopeperordnum"] == C.FIRST_SURGEON)
    valid = F.filter("anaesthesia", lambda a: a["infopeanedesope"] != C.ANAESTHESIA_VOID)
    rows = done.select("*", F.explode_outer(first).alias("__k")).select("*", F.explode_outer(valid).alias("__a"))
    rows = _with_patient(rows.withColumn("__day", F.col("__r.infopefec")).drop(
        "diagnoses", "procedures", "reports", "anaesthesia"), encounters, persons)
    anio, periodo = period_of(F.col("__day"))

    def time(name: str, otherwise: str | None = None) -> Column:
        own = format_hour_minute(f"__a.{name}")
        return F.coalesce(own, format_hour_minute(f"__r.{otherwise}")) if otherwise else own

    return rows.select(
        F.col("solopeoricenasicod").alias("cod_oricentro"), F.col("solopecenasicod").alias("cod_centro"),
        anio.alias("anio"), periodo.alias("periodo"), F.col("solopearehoscod").alias("cod_area"),
        F.col("solopeservhoscod").alias("cod_servicio"), F.col("solopenum").alias("num_solicitud"),
        F.col("__r.infopesecnum").alias("secuencia"), F.col("__p.infopecpscod").alias("cod_procedimiento"),
        F.col("__p.grdcmccod").alias("cod_complejidad"), F.col("__k.infopepersopcod").alias("cod_tipo_cirujano"),
        F.col("__k.infopetipdocidenpercod").alias("cod_tipdoc_medico"),
        F.col("__k.infopeperasisdocidennum").alias("dni_medico"), F.col("__day").alias("fecha_operacion"),
        *_patient_columns("__day"), F.col("solopeactmednum").alias("acto_med"),
        F.col("solopecenquicod").alias("cod_quirofano"), F.col("solopesalopecod").alias("cod_sala"),
        time("infopedursali").alias("hora_ini_sala"), time("infopedursalf").alias("hora_fin_sala"),
        time("infopedursal", "infopeopetpo").alias("duracion_sala"),
        F.col("__a.infopeaneanecod").alias("cod_anestesia"),
        time("infopeduranei").alias("hora_ini_anestesia"), time("infopeduranef").alias("hora_fin_anestesia"),
        time("infopedurane", "infopeanetpo").alias("duracion_anestesia"),
        time("infopehiniope", "infopeingsophor").alias("hora_ini_operacion"),
        time("infopehfinope", "infopesoptpo").alias("hora_fin_operacion"),
        time("infopehdurope").alias("duracion_operacion"), F.col("conopecod").alias("cod_tipo_programacion"),
        F.col("solopefec").alias("fecha_solicitud"), F.col("solopesolfec").alias("fecha_solicitada"),
        F.col("solopeprofec").alias("fecha_programada"), F.col("__r.desesocod").alias("cod_destino_egreso"),
        F.col("solopecrefec").alias("fecha_creacion"))


def stage_suspended_surgeries(requests: DataFrame, encounters: DataFrame, persons: DataFrame) -> DataFrame:
    """Suspended requests by scheduled date, one row per different diagnosis and procedure.

    A request without diagnoses or procedures keeps a row with NULL there; one without a
    scheduled date belongs to no month and gives none.
    """
    suspended = requests.where((F.col("estsopcod") == C.REQUEST_SUSPENDED) & F.col("solopeprofec").isNotNull())
    rows = (suspended.select("*", F.explode_outer(F.array_distinct("diagnoses")).alias("__d"))
            .select("*", F.explode_outer(F.array_distinct("procedures")).alias("__p"))
            .drop("diagnoses", "procedures", "reports", "anaesthesia"))
    anio, periodo = period_of(F.col("solopeprofec"))
    return _with_patient(rows, encounters, persons).select(
        F.col("solopeoricenasicod").alias("cod_oricentro"), F.col("solopecenasicod").alias("cod_centro"),
        anio.alias("anio"), periodo.alias("periodo"), F.col("solopeservhoscod").alias("cod_servicio"),
        F.col("solopesolservhoscod").alias("cod_servicio_solicitante"), F.col("solopenum").alias("num_solicitud"),
        F.col("solopeactmednum").alias("acto_med"), *_patient_columns("solopeprofec"),
        F.col("solopefec").alias("fecha_solicitud"), F.col("solopesolfec").alias("fecha_solicitada"),
        F.col("solopeprofec").alias("fecha_programada"), F.col("__d.solopediagcod").alias("cod_diagnostico"),
        F.col("__p.solopecpscod").alias("cod_procedimiento"), F.col("__p.grdcmccod").alias("cod_complejidad"),
        F.col("motsopcod").alias("cod_motivo_suspension"), F.col("solopecenquicod").alias("cod_quirofano"),
        F.col("solopecrefec").alias("fecha_registro"))


def stage_surgery_requests(requests: DataFrame) -> DataFrame:
    """All plain columns of the requests, filed under the month of the scheduled date.

    Requests without that date belong to no month and are left out.
    """
    anio, periodo = period_of(F.col("solopeprofec"))
    plain = [f.name for f in requests.schema if not isinstance(f.dataType, ArrayType)
             and f.name not in ("anio", "periodo")]
    return requests.where("solopeprofec is not null").select(*plain, anio.alias("anio"), periodo.alias("periodo"))


def theatre_indicators(requests: DataFrame) -> DataFrame:
    """Scheduled, operated and suspended requests per facility and scheduled month.

    ``tasa_suspension`` is the suspended share of the scheduled.  ``espera_media`` is the
    mean number of days from request to first operation, over operated requests that have
    both dates; a request with several reports counts once.
    """
    reports = F.filter("reports", lambda r: r.isNotNull())
    operated = F.coalesce(F.size(reports) > 0, F.lit(False))
    first = F.array_min(F.transform(reports, lambda r: r["infopefec"]))
    suspended = F.count_if(F.col("estsopcod") == C.REQUEST_SUSPENDED)
    return (requests.where("solopeprofec is not null")
            .withColumn("periodo", period_of(F.col("solopeprofec"))[1])
            .groupBy("solopeoricenasicod", "solopecenasicod", "periodo")
            .agg(F.count(F.lit(1)).alias("programadas"), F.count_if(operated).alias("operadas"),
                 suspended.alias("suspendidas"),
                 (suspended / F.count(F.lit(1))).alias("tasa_suspension"),
                 F.avg(F.datediff(first, "solopefec")).alias("espera_media")))
