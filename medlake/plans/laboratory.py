"""Laboratory exams of the preventive programme."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlake import codes as C
from medlake.functions.codes import decode
from medlake.functions.dates import age_parts, period_of
from medlake.operators.joins import pair_keys
from medlake.plans.chains import encounter_patients


def stage_lab_results(results: DataFrame, encounters: DataFrame, persons: DataFrame,
                      programme: str = C.PREVENTIVE_PROGRAMME) -> DataFrame:
    """Distinct exam lines of sub-activities whose name contains ``programme``, with their normal ranges.

    The name is compared as written.  An exam without ranges keeps one row, as does one
    whose encounter or person is unknown.
    """
    exams = results.where(F.col("actespnom").contains(programme)).select(
        "*", F.explode_outer("ranges").alias("__v")).drop("ranges")
    who = encounter_patients(encounters, persons, [])
    pairs = [("resexaoricenasicod", "oricenasicod"), ("resexacenasicod", "cenasicod"),
             ("solexaactmedorinum", "actmednum")]
    anio, periodo = period_of(F.col("resexafec"))
    return exams.join(who, pair_keys(exams, who, pairs), "left").select(
        anio.alias("anio"), periodo.alias("periodo"), F.col("resexaoricenasicod").alias("cod_oricentro"),
        F.col("resexacenasicod").alias("cod_centro"), F.col("solexaarehoscod").alias("cod_area"),
        F.col("solexaservhoscod").alias("cod_servicio"), F.col("solexaactcod").alias("cod_actividad"),
        F.col("solexaactespcod").alias("cod_subactividad"), F.col("perdocidennum").alias("doc_paciente"),
        decode("persexocod", C.SEX_LABELS).alias("sexo"), age_parts("pernacfec", "resexafec")[0].alias("anio_edad"),
        F.col("percenasiadscod").alias("cas_adscripcion"), F.col("resexacpscod").alias("examen"),
        F.col("__v.resexvplldetord").alias("orden_plantilla"), F.col("__v.resexdexaund").alias("unidad"),
        F.col("__v.resexdexanorval").alias("valores_masculino"),
        F.col("__v.resexdfemexanorval").alias("valores_femenino"),
        F.col("__v.resexdexaotrnorval").alias("valores_otros")).distinct()
