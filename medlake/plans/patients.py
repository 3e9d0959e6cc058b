"""Patient contacts across care settings and the first date each patient was seen."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlake import codes as C
from medlake.functions.dates import parse_dmy


def patient_contacts(visits: DataFrame, attentions: DataFrame) -> DataFrame:
    """Outpatient visits and emergency attentions stacked as (source, centre, patient, date)."""
    ce = visits.select(F.lit("ce").alias("source"), "cod_centro", "doc_paciente",
                       F.col("fecha_atencion").alias("contact_date"))
    eme = attentions.select(F.lit("eme").alias("source"),
                            F.col("ateemecenasicod").alias("cod_centro"), "doc_paciente",
                            parse_dmy("ateemefec").alias("contact_date"))
    return ce.unionByName(eme)


def dated_contacts(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Stack (doc_paciente, seen_on) of each source, tagged, skipping unusable rows."""
    out = None
    for name, df in sources.items():
        rows = (df.select(F.lit(name).alias("source"), "doc_paciente", "seen_on", *(
                    [c for c in ("network",) if c in df.columns]))
                  .where(F.col("doc_paciente").isNotNull() & (F.col("doc_paciente") != "") &
                         F.col("seen_on").isNotNull()))
        out = rows if out is None else out.unionByName(rows, allowMissingColumns=True)
    return out


def first_seen(contacts: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Earliest date per (year, patient, source) and, as source ``all``, over every source.

    The overall date is taken from the per-source minima, so the second
    aggregate reads an already reduced table.
    """
    year = F.date_format("seen_on", "yyyy").alias("anio")
    keys = [*extra_keys, "doc_paciente"]
    per_source = (contacts.groupBy(year, *keys, "source")
                          .agg(F.min("seen_on").alias("first_date")))
    overall = (per_source.groupBy("anio", *keys)
                         .agg(F.min("first_date").alias("first_date"))
                         .withColumn("source", F.lit("all")))
    cols = ["anio", *keys, "source", "first_date"]
    return per_source.select(*cols).unionByName(overall.select(*cols))


def first_seen_sources(visits: DataFrame, appointments: DataFrame,
                       attentions: DataFrame) -> dict[str, DataFrame]:
    """Visit dates, attended appointment dates and emergency attention dates."""
    return {
        "visit": visits.select("doc_paciente", F.col("fecha_atencion").alias("seen_on")),
        "appointment": appointments.where(F.col("cod_estado_cita") == C.APPOINTMENT_ATTENDED)
                                   .select("doc_paciente", F.col("fecha_cita").alias("seen_on")),
        "emergency": attentions.select("doc_paciente", parse_dmy("ateemefec").alias("seen_on")),
    }


def first_contact_sources(visits: DataFrame, attentions: DataFrame, diagnoses: DataFrame,
                          admissions: DataFrame, emergency_crosswalk: DataFrame,
                          others: Mapping[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Dated contacts per care network for :func:`first_seen`.

    Physician visits count only at the patient's home centre.  Emergency
    attentions count when they carry a diagnosis code and their admission's
    care unit maps to a standard unit of :data:`medlake.codes.CONTACT_UNITS`.  ``others``
    adds further sources (non-physician, dental) that already have
    ``network``, ``doc_paciente`` and ``seen_on``.
    """
    from medlake.operators.joins import semi_join
    physician = (visits.where(F.col("cas_adscripcion") == F.col("cod_centro"))
                       .select(F.col("cod_oricentro").alias("network"), "doc_paciente",
                               F.col("fecha_atencion").alias("seen_on")))
    att_keys = ["ateemeoricenasicod", "ateemecenasicod", "ateemeactmednum"]
    coded = diagnoses.where(F.col("diagcod").isNotNull() & (F.trim("diagcod") != "") &
                            (F.col("diagcod") != C.NO_CODE))
    diagnosed = semi_join(attentions, coded, [(k, k) for k in att_keys + ["ateemesecnum"]])
    standard = emergency_crosswalk.where(F.col("cod_estandar").isin(*C.CONTACT_UNITS))
    units = semi_join(admissions, standard, [("admemecenasicod", "cod_centro"), ("admemetopemecod", "cod_topico"),
                                             ("admemeemecod", "cod_emergencia")])
    in_units = semi_join(diagnosed, units, list(zip(att_keys, ["admemeoricenasicod",
                                                               "admemecenasicod",
                                                               "admemeactmednum"])))
    emergency = in_units.select(F.col("ateemeoricenasicod").alias("network"), "doc_paciente",
                                parse_dmy("ateemefec").alias("seen_on"))
    return {"physician": physician, "emergency": emergency, **(others or {})}
