"""Lookups that the staging jobs share: a row's appointment, its staff shift and its patient.

Sources repeat rows, so every lookup is first reduced to one row per key with a
partial aggregate; following a chain never multiplies or drops the staged rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlake.operators.groups import best_per_key
from medlake.operators.joins import lookup_spread, pair_keys
from medlake.plans.appointments import SHIFT_KEY
from medlake.plans.persons import enrolment_date

#: An encounter in the appointment and visit tables.
ENCOUNTER = ["cod_oricentro", "cod_centro", "acto_med"]
#: Shift columns in the order of the appointment shift key.
SHIFT_SOURCE_KEY = ["oricenasicod", "cenasicod", "arehoscod", "servhoscod", "actcod", "actespcod",
                    "tipdocidenpercod", "perasisdocidennum", "properfec", "properturhorini",
                    "properturhorfin"]
SHIFT_DETAILS = ["propertipoprogperscod", "properprohortot", "estprogcitcod", "motsusprogcod"]
PATIENT_DETAILS = ["pertipdocidencod", "pernacfec", "persexocod", "percenasiadscod", "pertipoparecod"]


def one_shift_per_key(shifts: DataFrame) -> DataFrame:
    """One shift line per 11-column key: the first by its detail columns (repeats collapse)."""
    return best_per_key(shifts.select(*SHIFT_SOURCE_KEY, *SHIFT_DETAILS), SHIFT_SOURCE_KEY,
                        SHIFT_DETAILS, SHIFT_DETAILS)


def appointment_per_encounter(appointments: DataFrame) -> DataFrame:
    """One appointment per encounter (repeated rows collapse), with its shift key and dates."""
    details = [c for c in SHIFT_KEY if c not in ENCOUNTER] + ["fecha_solicitud"]
    one = best_per_key(appointments.select(*ENCOUNTER, *details), ENCOUNTER, details, details)
    return one.select(*[F.col(c).alias(f"__c_{c}") for c in ENCOUNTER + details])


def patient_per_document(persons: DataFrame) -> DataFrame:
    """The newest-enrolled record of each identity document number."""
    newest = best_per_key(persons.where(F.col("perdocidennum").isNotNull())
                          .withColumn("__enrol", enrolment_date("perinsfec")),
                          ["perdocidennum"], ["__enrol", "persecnum"], PATIENT_DETAILS, largest=True)
    return newest.select(F.col("perdocidennum").alias("__p_doc"), *PATIENT_DETAILS)


def join_appointment(rows: DataFrame, appointments: DataFrame,
                     encounter: Sequence[str] = ENCOUNTER) -> DataFrame:
    """Add the appointment of each row's encounter as ``__c_*`` columns, NULL without one."""
    appt = appointment_per_encounter(appointments)
    return rows.join(appt, pair_keys(rows, appt, [(e, f"__c_{c}") for e, c in zip(encounter, ENCOUNTER)]),
                     "left")


def join_shift(rows: DataFrame, shifts: DataFrame, key: Sequence[str], looked_up: bool = False) -> DataFrame:
    """Add the details and times (``__s_*``) of the shift that the 11 ``key`` columns name.

    Say ``looked_up`` if the key comes from a lookup, which leaves it NULL in every row without a match.
    """
    sh = one_shift_per_key(shifts)
    sh = sh.select(*[F.col(c).alias(f"__s_{c}") for c in SHIFT_SOURCE_KEY], *SHIFT_DETAILS)
    pairs = [(k, f"__s_{s}") for k, s in zip(key, SHIFT_SOURCE_KEY)]
    return lookup_spread(rows, sh, pairs) if looked_up else rows.join(sh, pair_keys(rows, sh, pairs), "left")


def join_patient(rows: DataFrame, persons: DataFrame, document: str) -> DataFrame:
    """Add the details of the person whose identity document number is ``document``."""
    pat = patient_per_document(persons)
    return lookup_spread(rows, pat, [(document, "__p_doc")]).drop("__p_doc")


def encounter_patients(encounters: DataFrame, persons: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Encounters with ``columns`` of their own and the person they belong to, NULL without one."""
    names = ["perdocidennum", "perapepatdes", "perapematdes", "perprinomdes", *PATIENT_DETAILS]
    p = persons.select(F.col("persecnum").alias("__p_num"), *names)
    kept = encounters.select("oricenasicod", "cenasicod", "actmednum", "actmedpacsecnum",
                             "actmedtipsegcod", "actmedtipopacicod", "actmedestgrav", *columns)
    return lookup_spread(kept, p, [("actmedpacsecnum", "__p_num")]).drop("__p_num")
