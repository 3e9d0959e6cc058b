"""The person master: staging it whole, numbering its records, ages at an event.

A person may have several master records under the same identity document
(one per enrolment); the newest enrolment is record 1.  Identity documents
are not spread evenly (a placeholder document can cover many records), so
the numbering never holds one document's records in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from medlake.functions.dates import age_parts
from medlake.functions.text import scrub_text
from medlake.operators.components import links_by_keys, smallest_linked
from medlake.operators.groups import number_within_groups

#: The identity document of a person record: document type and number.
PERSON_DOCUMENT = ["pertipdocidencod", "perdocidennum"]


def stage_persons(persons: DataFrame) -> DataFrame:
    """Every person record with each text column scrubbed of unloadable text.

    NUL characters, invalid UTF-8 and replacement characters are removed;
    NULL stays NULL and non-text columns pass unchanged.  No row is dropped
    and nothing is partitioned: the master is one table.
    """
    cols = [scrub_text(f.name).alias(f.name) if isinstance(f.dataType, StringType)
            else F.col(f.name) for f in persons.schema.fields]
    return persons.select(*cols)


def enrolment_date(text: str = "perinsfec") -> F.Column:
    """The enrolment date from its ``dd/MM/yyyy`` text; NULL when it does not parse."""
    return F.try_to_date(F.col(text), "dd/MM/yyyy")


def rank_person_records(persons: DataFrame, enrolment: str = "perinsfec",
                        record_id: str = "persecnum") -> DataFrame:
    """All person records with ``row_num``: 1 for the newest enrolment of each document.

    Records of a document are numbered by enrolment date descending, a
    missing or unparseable date first, then by ``record_id``.  Every record
    is kept; a NULL document part forms its own group.
    """
    dated = persons.withColumn("__enrol", enrolment_date(enrolment))
    numbered = number_within_groups(
        dated, PERSON_DOCUMENT,
        [F.col("__enrol").desc_nulls_first(), F.col(record_id).asc_nulls_last()])
    return numbered.select("row_num", *persons.columns)


def patient_index(persons: DataFrame) -> DataFrame:
    """Every person record with its patient: records linked by document or by name, birth date and sex.

    Links carry over.  ``paciente`` is the patient's smallest record, ``registros`` the
    number of records and ``vigente`` the latest enrolment, ties to the highest record.
    Texts are compared in lower case without outer blanks; an empty part never links.
    """
    def same(name: str) -> Column:
        text = F.lower(F.trim(F.col(name).cast("string")))
        return F.when(text != "", text)

    identity = ["perapepatdes", "perapematdes", "perprinomdes", "pernacfec", "persexocod"]
    links = links_by_keys(persons, "persecnum", [[same(c) for c in PERSON_DOCUMENT], [same(c) for c in identity]])
    linked = smallest_linked(links).select(F.col("a").alias("persecnum"), F.col("b").alias("linked"))
    records = persons.select("persecnum", enrolment_date().alias("enrolled")).join(linked, "persecnum", "left").select(
        "persecnum", F.coalesce("linked", "persecnum").alias("paciente"), F.struct("enrolled", "persecnum").alias("enrolment"))
    patients = records.groupBy("paciente").agg(F.count("*").alias("registros"), F.max("enrolment")["persecnum"].alias("vigente"))
    return records.join(patients, "paciente").select("persecnum", "paciente", "registros", "vigente")


def age_at(df: DataFrame, birth: str, at: str, prefix: str = "edad") -> DataFrame:
    """Add completed years, remaining months and remaining days from ``birth`` to ``at``."""
    years, months, days = age_parts(birth, at)
    return df.select("*", years.alias(f"{prefix}_anios"), months.alias(f"{prefix}_meses"),
                     days.alias(f"{prefix}_dias"))
