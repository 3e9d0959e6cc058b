"""Outpatient visits: primary diagnosis, standard codes and the visit class.

The monthly warehouse load classifies each physician visit row:

0. no primary diagnosis (NULL or empty code);
6. the encounter's only primary line of its month is a no-show code
   (``Z75.``/``Z53.``) while secondary lines exist;
1. alone in its group, no-show code;
2. alone in its group;
3. first of its group, no-show code;
4. first of its group;
5. any other row of a group.

A group is the same facility, sub-activity, physician, patient, encounter,
visit date and standard variable.  Both joins (to primary diagnosis lines
and to the crosswalk) can multiply rows; the class labels those rows and
nothing is removed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlake import codes as C
from medlake.functions.codes import is_noshow_code
from medlake.functions.dates import period_of
from medlake.operators.groups import group_size_and_first
from medlake.operators.joins import apply_crosswalk, pair_keys
from medlake.session import stored

VISIT_COLUMNS = [
    "anio", "periodo", "cod_oricentro", "cod_centro", "acto_med", "cod_servicio",
    "cod_actividad", "cod_subactividad", "dni_medico", "doc_paciente", "fecha_atencion",
    "anio_edad", "sexo", "cas_adscripcion",
]
STANDARD_CODES = ["cod_especialidad", "cod_subespecialidad", "cod_agrupador", "cod_variable"]
CLASSIFIED_COLUMNS = VISIT_COLUMNS + STANDARD_CODES + [
    "cod_diag", "cod_tipo_diag", "total_en_particion", "clasificacion"]
DIAGNOSIS_COLUMNS = [
    "atenamboricenasicod", "atenambcenasicod", "atenambnum", "diagcod",
    "atenambdiagord", "atenambtipodiagcod", "anio", "periodo",
]
ENCOUNTER_KEYS = ["atenamboricenasicod", "atenambcenasicod", "atenambnum"]
ACTIVITY_KEYS = [("cod_actividad", "cod_actividad"), ("cod_subactividad", "cod_subactividad"),
                 ("cod_servicio", "cod_servicio")]
GROUP_KEYS = ["cod_oricentro", "cod_centro", "cod_subactividad", "dni_medico", "doc_paciente",
              "acto_med", "fecha_atencion", "cod_variable"]
GROUP_ORDER = ["cod_diag", "cod_tipo_diag", "cod_especialidad", "cod_subespecialidad",
               "cod_agrupador"]
#: Columns that break ties left by GROUP_ORDER, so that the first row of a
#: group does not depend on row order.  Copies of the same row are told
#: apart by the row ids of the joined inputs.
TIE_BREAK = ["cod_servicio", "cod_actividad", "anio_edad", "sexo", "cas_adscripcion",
             "__vid", "__did", "__cid"]


def noshow_diagnosis_lines(diagnoses: DataFrame) -> DataFrame:
    """Diagnosis lines whose code records a no-show (``Z75.``/``Z53.``, case-sensitive)."""
    return diagnoses.where(is_noshow_code("diagcod")).select(*DIAGNOSIS_COLUMNS)


def max_diagnosis_ordinal(diagnoses: DataFrame) -> DataFrame:
    """Highest diagnosis ordinal per encounter and month."""
    return (diagnoses.groupBy(*ENCOUNTER_KEYS, "periodo")
            .agg(F.max("atenambdiagord").alias("max_orden")))


def zonly_encounters(diagnoses: DataFrame) -> DataFrame:
    """Encounters whose only primary line of the month is a no-show code, with secondary lines.

    Exactly one line (copies counted separately) of ordinal 1 with a no-show
    code, and a highest ordinal above 1, among the lines of that month.
    """
    z_primary = (F.col("atenambdiagord") == 1) & is_noshow_code("diagcod")
    stats = diagnoses.groupBy(*ENCOUNTER_KEYS, "periodo").agg(
        F.count_if(F.coalesce(z_primary, F.lit(False))).alias("__z"),
        F.max("atenambdiagord").alias("__max"))
    return (stats.where((F.col("__z") == 1) & (F.col("__max") > 1))
                 .select(*ENCOUNTER_KEYS, "periodo"))


def distinct_diagnoses(diagnoses: DataFrame) -> DataFrame:
    """Diagnosis lines with exact duplicate rows removed."""
    return diagnoses.select(*DIAGNOSIS_COLUMNS).distinct()


def _primary_lines(diagnoses: DataFrame, same_period: bool, with_ids: bool) -> DataFrame:
    lines = diagnoses.where(F.col("atenambdiagord") == 1)
    cols = [F.col("atenamboricenasicod").alias("__d_ori"), F.col("atenambcenasicod").alias("__d_cen"),
            F.col("atenambnum").alias("__d_num"),
            F.col("diagcod").alias("cod_diag"), F.col("atenambtipodiagcod").alias("cod_tipo_diag")]
    if same_period:
        cols.append(F.col("periodo").alias("__d_per"))
    lines = lines.select(*cols)
    if with_ids:
        lines = lines.withColumn("__did", F.monotonically_increasing_id())
    return lines


def _join_primary(visits: DataFrame, lines: DataFrame, same_period: bool) -> DataFrame:
    test = ((visits["cod_oricentro"] == lines["__d_ori"]) &
            (visits["cod_centro"] == lines["__d_cen"]) &
            (visits["acto_med"] == lines["__d_num"]))
    if same_period:
        test = test & (visits["periodo"] == lines["__d_per"])
    drop = ["__d_ori", "__d_cen", "__d_num"] + (["__d_per"] if same_period else [])
    return visits.join(lines, test, "left").drop(*drop)


def primary_diagnosis_visits(visits: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Each visit row with its primary diagnosis lines of the same month (kept when none)."""
    v = visits.select(*VISIT_COLUMNS)
    out = _join_primary(v, _primary_lines(diagnoses, True, False), True)
    return out.select(*VISIT_COLUMNS, "cod_diag", "cod_tipo_diag")


def crosswalk_visits(visits: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Visits with standard specialty, sub-specialty, grouper and variable codes."""
    v = visits.select(*VISIT_COLUMNS)
    return apply_crosswalk(v, crosswalk, ACTIVITY_KEYS, STANDARD_CODES).select(
        *VISIT_COLUMNS, *STANDARD_CODES)


def _tagged_crosswalk(crosswalk: DataFrame) -> DataFrame:
    return crosswalk.select(*[k for k, _ in ACTIVITY_KEYS], *STANDARD_CODES).withColumn(
        "__cid", F.monotonically_increasing_id())


def classify_visits(visits: DataFrame, diagnoses: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Each visit row with its primary diagnosis, standard codes and class 0 to 6.

    Primary lines of the same month join on facility, encounter and month;
    the Z-only test uses the same keys, so both sides are shuffled once on
    them.  The joined rows are written once; group size and first row come from
    one aggregate over them joined back
    (see :func:`medlake.operators.groups.group_size_and_first`).
    """
    v = visits.select(*VISIT_COLUMNS).withColumn("__vid", F.monotonically_increasing_id())
    lines = _primary_lines(diagnoses, True, True)
    zonly = zonly_encounters(diagnoses).select(
        F.col("atenamboricenasicod").alias("__z_ori"), F.col("atenambcenasicod").alias("__z_cen"),
        F.col("atenambnum").alias("__z_num"), F.col("periodo").alias("__z_per"),
        F.lit(True).alias("__zonly"))
    lines = lines.join(
        zonly,
        (lines["__d_ori"] == zonly["__z_ori"]) & (lines["__d_cen"] == zonly["__z_cen"]) &
        (lines["__d_num"] == zonly["__z_num"]) & (lines["__d_per"] == zonly["__z_per"]),
        "left").drop("__z_ori", "__z_cen", "__z_num", "__z_per")
    with_diag = _join_primary(v, lines, True)
    with_codes = apply_crosswalk(with_diag, _tagged_crosswalk(crosswalk), ACTIVITY_KEYS,
                                 STANDARD_CODES + ["__cid"])
    ranked = group_size_and_first(stored(with_codes, "visits_with_codes"), GROUP_KEYS, GROUP_ORDER + TIE_BREAK,
                                  size_col="total_en_particion")
    z = is_noshow_code("cod_diag")
    size_one = F.col("total_en_particion") == 1
    first = F.col("is_first")
    clase = (F.when(F.col("cod_diag").isNull() | (F.col("cod_diag") == ""), 0)
             .when(F.coalesce(F.col("__zonly"), F.lit(False)), 6)
             .when(size_one & z, 1)
             .when(size_one, 2)
             .when(first & z, 3)
             .when(first, 4)
             .otherwise(5))
    return ranked.select(*VISIT_COLUMNS, *STANDARD_CODES, "cod_diag", "cod_tipo_diag",
                         F.col("total_en_particion").cast("bigint").alias("total_en_particion"),
                         clase.cast("int").alias("clasificacion"))


def classify_visits_v1(visits: DataFrame, diagnoses: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """The earlier five-class rule, kept to restate months as first published.

    Primary lines join on facility and encounter from any month; groups are
    ordered by diagnosis descending with NULLs first; there is no class 0
    or 6, so a missing diagnosis is classed like any other non-no-show code.
    """
    v = visits.select(*VISIT_COLUMNS).withColumn("__vid", F.monotonically_increasing_id())
    with_diag = _join_primary(v, _primary_lines(diagnoses, False, True), False)
    with_codes = apply_crosswalk(with_diag, _tagged_crosswalk(crosswalk), ACTIVITY_KEYS,
                                 STANDARD_CODES + ["__cid"])
    ranked = group_size_and_first(stored(with_codes, "visits_with_codes"), GROUP_KEYS, GROUP_ORDER + TIE_BREAK,
                                  descending=True, size_col="total_en_particion")
    z = F.coalesce(is_noshow_code("cod_diag"), F.lit(False))
    size_one = F.col("total_en_particion") == 1
    first = F.col("is_first")
    clase = (F.when(size_one & z, 1).when(size_one, 2)
             .when(first & z, 3).when(first, 4).otherwise(5))
    return ranked.select(*VISIT_COLUMNS, *STANDARD_CODES, "cod_diag", "cod_tipo_diag",
                         F.col("total_en_particion").cast("bigint").alias("total_en_particion"),
                         clase.cast("int").alias("clasificacion"))


def countable_visits(classified: DataFrame) -> DataFrame:
    """Medical consultations that count as delivered care (variable 001, activity 91, class 2/4/6)."""
    return classified.where(
        (F.col("cod_variable") == C.VARIABLE_CONSULTATION) &
        (F.col("cod_actividad") == C.ACTIVITY_CONSULTATION) &
        F.col("clasificacion").isin(list(C.COUNTABLE_CLASSES)))


def diagnoses_in_visit_period(diagnoses: DataFrame, visits: DataFrame) -> DataFrame:
    """Diagnosis lines of physician visits, each taking its visit's year and month.

    Lines are inner-joined to the visit rows of the same encounter from any
    month, so late-coded lines move to their visit's month; a repeated visit
    row repeats the line.
    """
    v = visits.select(F.col("cod_oricentro").alias("__v_ori"), F.col("cod_centro").alias("__v_cen"),
                      F.col("acto_med").alias("__v_num"), F.col("anio").alias("__v_anio"),
                      F.col("periodo").alias("__v_per"))
    d = diagnoses.select(*DIAGNOSIS_COLUMNS)
    j = d.join(v, (d["atenamboricenasicod"] == v["__v_ori"]) & (d["atenambcenasicod"] == v["__v_cen"]) &
               (d["atenambnum"] == v["__v_num"]), "inner")
    return j.select(*[F.col(c) for c in DIAGNOSIS_COLUMNS[:-2]],
                    F.col("__v_anio").alias("anio"), F.col("__v_per").alias("periodo"))


def diagnoses_of_active_visits(diagnoses: DataFrame, visits: DataFrame, names: Sequence[str]) -> DataFrame:
    """Diagnosis lines of other visit records, each taking the year and month of its visit's date.

    ``visits`` has ``cod_oricentro``, ``cod_centro``, ``acto_med``, ``fecha_atencion`` and
    the record state ``estado``; only active ones count.  ``names`` are the output's
    names for origin, centre, encounter, diagnosis, its ordinal and its type.
    """
    anio, periodo = period_of("fecha_atencion")
    v = visits.where(F.col("estado") == C.ACTIVE).select("cod_oricentro", "cod_centro", "acto_med", anio.alias("__anio"), periodo.alias("__per"))
    lines = diagnoses.select(*DIAGNOSIS_COLUMNS[:-2])
    joined = lines.join(v, pair_keys(lines, v, list(zip(DIAGNOSIS_COLUMNS, v.columns[:3]))))
    return joined.select(*[F.col(c).alias(name) for c, name in zip(DIAGNOSIS_COLUMNS, names)],
                         F.col("__per").alias("periodo"), F.col("__anio").alias("anio"))


def derive_dimensions(crosswalk: DataFrame) -> DataFrame:
    """Specialty, sub-specialty, grouper and variable dimensions of the crosswalk.

    One row per distinct (dimension, code, label); a code with two labels
    gives two rows, and NULL codes or labels are kept as values.
    """
    parts = [("especialidad", "cod_especialidad", "especialidad"),
             ("subespecialidad", "cod_subespecialidad", "subespecialidad"),
             ("agrupador", "cod_agrupador", "agrupador"),
             ("variable", "cod_variable", "variable")]
    out = None
    for name, code, label in parts:
        one = crosswalk.select(F.lit(name).alias("dimension"), F.col(code).alias("code"),
                               F.col(label).alias("label"))
        out = one if out is None else out.unionByName(one)
    return out.distinct()


def specialty_keys(crosswalk: DataFrame) -> DataFrame:
    """Specialty dimension with an integer id in natural-key order (NULLs last)."""
    from medlake.operators.groups import number_within_groups
    pairs = crosswalk.select("cod_especialidad", "especialidad", F.lit(0).alias("__all")).distinct()
    order = [F.col("cod_especialidad").asc_nulls_last(), F.col("especialidad").asc_nulls_last()]
    return number_within_groups(pairs, ["__all"], order, "id").select("id", "cod_especialidad", "especialidad")
