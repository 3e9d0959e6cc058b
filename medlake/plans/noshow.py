"""No-show features: cleaning, sampling, splitting and profiles.

The feature table has one appointment per row and the label ``desercion``
(1 no-show).  Every step here is a distributed aggregate or join: sample and
split quotas are exact per class without ordering a whole class in one
task (:func:`medlake.operators.groups.smallest_per_group`), and the rows
chosen depend only on their content and the seed, never on row order or
partitioning.  Repeated rows are distinct draws: each copy is numbered
before it is hashed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medlake import codes as C
from medlake.operators.groups import number_copies, smallest_per_group
from medlake.operators.ordering import top_values

LABEL = "desercion"
FEATURE_COLUMNS = ["desercion", "cod_actividad", "anio_edad", "sexo", "cod_servicio",
                   "cod_subactividad", "dia_semana", "mes", "es_fin_semana"]
#: Categorical model inputs, one-hot encoded in this order.
CATEGORICAL = ["sexo", "cod_subactividad", "cod_servicio"]
#: Numeric model inputs, appended after the one-hot slots in this order.
NUMERIC = ["anio_edad", "dia_semana", "mes", "es_fin_semana"]
#: Plausible ages lie strictly between these bounds.
AGE_MIN_EXCLUSIVE, AGE_MAX_EXCLUSIVE = 0, 110
CALENDAR_FEATURES = ["dia_semana", "mes", "es_fin_semana"]


def whole_age(text) -> F.Column:
    """Age text, blanks trimmed, as an integer when it is a whole number in (0, 110)."""
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    value = F.when(t.rlike("^0*[0-9]{1,3}$"), F.regexp_replace(t, "^0+(?=[0-9])", "").try_cast("int"))
    return F.when((value > AGE_MIN_EXCLUSIVE) & (value < AGE_MAX_EXCLUSIVE), value)


def is_clean(columns: Sequence[str]) -> F.Column:
    """True for a row with no NULL in ``columns`` and a plausible whole age."""
    test = whole_age("anio_edad").isNotNull()
    for c in columns:
        test = test & F.col(c).isNotNull()
    return test


def clean_features(features: DataFrame) -> DataFrame:
    """Complete rows with a plausible age; the age becomes an integer.  Repeats stay."""
    return (features.where(is_clean(features.columns))
            .withColumn("anio_edad", whole_age("anio_edad"))
            .select(*features.columns))


def _draw_key(df: DataFrame, seed: int) -> DataFrame:
    """Number the copies of each row and add a seeded 64-bit hash of row and copy."""
    numbered = number_copies(df, occurrence="__copy")
    return numbered.withColumn(
        "__key", F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns], F.col("__copy")))


def _per_class_quota(df: DataFrame, quota) -> DataFrame:
    """Rows per class and the quota computed from that size (``quota(n)`` is a Column)."""
    return (df.groupBy(LABEL).agg(F.count(F.lit(1)).alias("__n"))
              .select(LABEL, quota(F.col("__n")).cast("long").alias("k")))


def balanced_sample(features: DataFrame, n: int = 200_000, seed: int = 42,
                    activity: str = C.ACTIVITY_CONSULTATION,
                    classes: Sequence[int] = (1, 0)) -> DataFrame:
    """Up to ``n`` consultation rows of each class, drawn reproducibly without replacement."""
    pool = features.where((F.col("cod_actividad") == activity) &
                          F.col(LABEL).isin(list(classes)))
    keyed = _draw_key(pool, seed)
    k = _per_class_quota(keyed, lambda size: F.least(size, F.lit(n)))
    flagged = smallest_per_group(keyed, LABEL, "__key", k, ["__copy"] + features.columns)
    return flagged.where("selected").select(*features.columns)


def stratified_split(clean: DataFrame, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Every row once, as ``train`` or ``test``; the test rows are the rounded share of each class."""
    keyed = _draw_key(clean, seed)
    k = _per_class_quota(keyed, lambda size: F.round(size * F.lit(test_share)))
    flagged = smallest_per_group(keyed, LABEL, "__key", k, ["__copy"] + clean.columns,
                                 flag="__test")
    return flagged.select(*clean.columns,
                          F.when(F.col("__test"), "test").otherwise("train").alias("split"))


def profile_nulls(features: DataFrame) -> DataFrame:
    """NULLs per column, all rows and clean rows, from one aggregation pass."""
    aggs = [F.sum(F.col(c).isNull().cast("long")).alias(c) for c in features.columns]
    counts = features.agg(F.count(F.lit(1)).alias("rows_total"),
                          F.sum(is_clean(features.columns).cast("long")).alias("rows_clean"),
                          *aggs)
    stacked = counts.unpivot(["rows_total", "rows_clean"], list(features.columns),
                             "column_name", "null_count")
    return stacked.select("column_name", F.col("null_count").cast("long"), "rows_total",
                          F.coalesce(F.col("rows_clean"), F.lit(0)).cast("long").alias("rows_clean"))


def class_balance(clean: DataFrame) -> DataFrame:
    """Clean rows per label and their share of all clean rows."""
    per = clean.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n"))
    # ``per`` has one row per label value, so this total is over a handful of rows.
    total = F.sum("n").over(Window.partitionBy())
    return per.select(LABEL, "n", (F.col("n") / total).cast("double").alias("share"))


def crosstab_by_label(clean: DataFrame, features: Sequence[str] = CALENDAR_FEATURES) -> DataFrame:
    """Counts per calendar feature value and label, zero-filled."""
    long = clean.select(LABEL, *features).unpivot([LABEL], list(features), "feature", "value")
    return (long.groupBy("feature", "value")
                .agg(F.sum((F.col(LABEL) == 0).cast("long")).alias("n_0"),
                     F.sum((F.col(LABEL) == 1).cast("long")).alias("n_1"))
                .select("feature", F.col("value").cast("int"), "n_0", "n_1"))


def age_histogram(clean: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width age bins between the smallest and largest age; empty bins included."""
    spark = clean.sparkSession
    stats = clean.agg(F.min("anio_edad").alias("lo"), F.max("anio_edad").alias("hi")).first()
    lo, hi = stats["lo"], stats["hi"]
    if lo is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, n bigint")
    width = (hi - lo) / bins
    if width > 0:
        b = F.least(F.floor((F.col("anio_edad") - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins))
    else:
        b = F.lit(1)
    counts = clean.groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    frame = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (frame.join(counts, "bin", "left")
                 .select("bin",
                         (F.lit(float(lo)) + (F.col("bin") - 1) * F.lit(float(width))).alias("lower"),
                         (F.lit(float(lo)) + F.col("bin") * F.lit(float(width))).alias("upper"),
                         F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def quartiles_by_label(clean: DataFrame) -> DataFrame:
    """Minimum, quartiles and maximum of age per label, interpolated linearly.

    ``percentile`` is exact and keeps one counter per distinct age, so its
    memory stays bounded by the age range however many rows a label has.
    """
    q = F.percentile(F.col("anio_edad").cast("double"), [0.25, 0.5, 0.75])
    return (clean.groupBy(LABEL)
                 .agg(F.min("anio_edad").cast("double").alias("min_age"), q.alias("__q"),
                      F.max("anio_edad").cast("double").alias("max_age"))
                 .select(LABEL, "min_age", F.col("__q")[0].alias("q1"),
                         F.col("__q")[1].alias("median"), F.col("__q")[2].alias("q3"),
                         "max_age"))


def top_categories(features: DataFrame, column: str = "cod_subactividad", k: int = 15) -> DataFrame:
    """The ``k`` most frequent non-NULL values, ranked by count then value."""
    return top_values(features, column, k)
