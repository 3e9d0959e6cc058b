"""Evaluation of scored predictions: confusion counts, curves and histograms.

Every function takes rows with an integer ``label`` (1 positive) and a
``score`` in [0, 1], and works by aggregation: counts per distinct score
first (a partial aggregate), then exact running totals over the score
order (:func:`medlake.operators.cumulative.running_sums`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlake.operators.cumulative import running_sums


def _ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; NULL when ``den`` is zero."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def _f1(p: Column, r: Column) -> Column:
    return _ratio(2 * p * r, p + r)


def class_report(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per class 0 and 1: tp, fp, fn, precision, recall, f1, support and overall accuracy.

    A row predicts 1 when its score is above ``threshold``.
    """
    pred = (F.col("score") > F.lit(threshold)).cast("int")
    lab = F.col("label")
    c = scored.agg(
        F.sum(((pred == 1) & (lab == 1)).cast("long")).alias("p11"),
        F.sum(((pred == 1) & (lab != 1)).cast("long")).alias("p1x"),
        F.sum(((pred == 0) & (lab == 0)).cast("long")).alias("p00"),
        F.sum(((pred == 0) & (lab != 0)).cast("long")).alias("p0x"),
        F.sum(((pred != 1) & (lab == 1)).cast("long")).alias("x11"),
        F.sum(((pred != 0) & (lab == 0)).cast("long")).alias("x00"),
        F.sum((pred == lab).cast("long")).alias("hit"),
        F.count(F.lit(1)).alias("all"))
    per_class = F.array(
        F.struct(F.lit(0).alias("label"), F.col("p00").alias("tp"), F.col("p0x").alias("fp"),
                 F.col("x00").alias("fn")),
        F.struct(F.lit(1).alias("label"), F.col("p11").alias("tp"), F.col("p1x").alias("fp"),
                 F.col("x11").alias("fn")))
    rows = c.select(F.explode(per_class).alias("r"), "hit", "all").select("r.*", "hit", "all")
    tp, fp, fn = (F.coalesce(F.col(x), F.lit(0)).cast("long") for x in ("tp", "fp", "fn"))
    precision, recall = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    return rows.select("label", tp.alias("tp"), fp.alias("fp"), fn.alias("fn"),
                       precision.alias("precision"), recall.alias("recall"),
                       _f1(precision, recall).alias("f1"), (tp + fn).alias("support"),
                       _ratio(F.col("hit"), F.col("all")).alias("accuracy"))


def threshold_report(scored: DataFrame, thresholds: Sequence[float] = (0.3, 0.5)) -> DataFrame:
    """Class-1 confusion counts and metrics at each threshold (score above it predicts 1)."""
    lab = F.col("label")
    aggs = []
    for i, t in enumerate(thresholds):
        pred = F.col("score") > F.lit(t)
        aggs += [F.sum((pred & (lab == 1)).cast("long")).alias(f"tp{i}"),
                 F.sum((pred & (lab != 1)).cast("long")).alias(f"fp{i}"),
                 F.sum((~pred & (lab != 1)).cast("long")).alias(f"tn{i}"),
                 F.sum((~pred & (lab == 1)).cast("long")).alias(f"fn{i}")]
    c = scored.agg(F.count(F.lit(1)).alias("all"), *aggs)
    per_t = F.array(*[F.struct(F.lit(float(t)).alias("threshold"),
                               *[F.col(f"{m}{i}").alias(m) for m in ("tp", "fp", "tn", "fn")])
                      for i, t in enumerate(thresholds)])
    rows = c.select(F.explode(per_t).alias("r"), "all").select("r.*", "all")
    tp, fp, tn, fn = (F.coalesce(F.col(x), F.lit(0)).cast("long") for x in ("tp", "fp", "tn", "fn"))
    precision, recall = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    return rows.select("threshold", tp.alias("tp"), fp.alias("fp"), tn.alias("tn"),
                       fn.alias("fn"), precision.alias("precision"), recall.alias("recall"),
                       _f1(precision, recall).alias("f1"),
                       _ratio(tp + tn, F.col("all")).alias("accuracy"))


def _score_counts(scored: DataFrame) -> DataFrame:
    return (scored.groupBy(F.col("score").cast("double").alias("score"))
                  .agg(F.sum((F.col("label") == 1).cast("long")).alias("pos"),
                       F.sum((F.col("label") != 1).cast("long")).alias("neg")))


def _at_or_above(scored: DataFrame) -> tuple[DataFrame, int, int]:
    """Per distinct score: positives and negatives with at least that score; and P, N."""
    counts = _score_counts(scored.where(F.col("score").isNotNull()))
    totals = counts.agg(F.sum("pos").alias("p"), F.sum("neg").alias("n")).first()
    cum = running_sums(counts, "score", ["pos", "neg"], descending=True)
    return cum, int(totals["p"] or 0), int(totals["n"] or 0)


def auc(scored: DataFrame) -> float | None:
    """Probability that a random positive outscores a random negative, ties counting half."""
    cum, p, n = _at_or_above(scored)
    if p == 0 or n == 0:
        return None
    # Negatives strictly below a score: all negatives minus those at or above it.
    below = F.lit(n) - F.col("cum_neg")
    pairs = F.col("pos").cast("double") * (below.cast("double") + F.col("neg") / 2.0)
    return float(cum.agg(F.sum(pairs)).first()[0]) / (float(p) * float(n))


def roc_curve(scored: DataFrame) -> DataFrame:
    """One point per distinct score (rows scoring at least it), the origin, and the area."""
    cum, p, n = _at_or_above(scored)
    area = auc(scored)
    points = cum.select(F.col("score").alias("threshold"),
                        _ratio(F.col("cum_neg"), F.lit(n)).alias("fpr"),
                        _ratio(F.col("cum_pos"), F.lit(p)).alias("tpr"))
    origin = scored.sparkSession.createDataFrame([(None, 0.0, 0.0)],
                                                 "threshold double, fpr double, tpr double")
    return points.unionByName(origin).withColumn("auc", F.lit(area).cast("double"))


def precision_recall_curve(scored: DataFrame) -> DataFrame:
    """Precision and recall when rows scoring at least each distinct score are positive."""
    cum, p, _ = _at_or_above(scored)
    return cum.select(F.col("score").alias("threshold"),
                      _ratio(F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg")).alias("precision"),
                      _ratio(F.col("cum_pos"), F.lit(p)).alias("recall"))


def score_histogram(scored: DataFrame, bins: int = 40, labels: Sequence[int] = (0, 1)) -> DataFrame:
    """Rows per label and equal-width score bin over [0, 1]; 1 falls in the last bin."""
    spark = scored.sparkSession
    b = F.least(F.floor(F.col("score") * F.lit(bins)).cast("int") + 1, F.lit(bins))
    counts = (scored.where(F.col("score").isNotNull())
                    .groupBy(F.col("label").cast("int").alias("label"), b.alias("bin"))
                    .agg(F.count(F.lit(1)).alias("n")))
    frame = spark.createDataFrame([(lab, i) for lab in labels for i in range(1, bins + 1)],
                                  "label int, bin int")
    return (frame.join(counts, ["label", "bin"], "left")
                 .select("label", "bin", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def model_report(scored: DataFrame, model: str, thresholds: Sequence[float] = (0.5,)) -> DataFrame:
    """Long table of a model's metrics: confusion counts and rates per threshold, and ROC area."""
    per_t = threshold_report(scored, thresholds)
    metrics = ["tp", "fp", "tn", "fn", "precision", "recall", "f1", "accuracy"]
    long = per_t.select("threshold", *[F.col(m).cast("double").alias(m) for m in metrics]) \
                .unpivot(["threshold"], metrics, "metric", "value")
    area = scored.sparkSession.createDataFrame([(None, "auc", auc(scored))],
                                               "threshold double, metric string, value double")
    return long.unionByName(area).select(F.lit(model).alias("model"), "threshold", "metric",
                                         "value")
