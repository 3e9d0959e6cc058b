"""No-show models: encoding, training, saving, scoring and importances.

The encoding and the classifier form one ``PipelineModel``, fitted on the
training rows only and saved together, so a later run scores new rows
with exactly the categories learned at training time.  One-hot slots hold
the training values of each category sorted as text; a value never seen in
training sets no slot.  Numeric inputs follow the slots unchanged.

Training reads its rows from a layout that depends on nothing but their content,
so the same input and seed give the same model however the upstream stages happened
to order their output.  Equal rows are numbered and spread over the partitions.  The
layout is computed once and kept in the checkpoint folder; encoding and classifier
both read it there, and one indexer learns all categories in a single pass.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medlake.operators.groups import ROWS_PER_TASK, number_copies
from medlake.plans.noshow import CATEGORICAL, LABEL, NUMERIC
from medlake.session import shared_dir

FEATURES = "features"


def encoding_stages() -> list:
    """String indexer and one-hot encoder for the categories, then the assembler."""
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"__idx_{c}" for c in CATEGORICAL],
                            stringOrderType="alphabetAsc", handleInvalid="keep")
    # The indexer puts unseen values on one extra last index; dropping the last
    # slot turns them into all zeros and leaves one slot per training value.
    encoder = OneHotEncoder(inputCols=[f"__idx_{c}" for c in CATEGORICAL],
                            outputCols=[f"__oh_{c}" for c in CATEGORICAL],
                            dropLast=True, handleInvalid="error")
    assembler = VectorAssembler(inputCols=[f"__oh_{c}" for c in CATEGORICAL] + NUMERIC,
                                outputCol=FEATURES)
    return [indexer, encoder, assembler]


def _stable_layout(df: DataFrame) -> DataFrame:
    """The rows in a stored layout that depends only on their content."""
    spark = df.sparkSession
    shared_dir(spark)
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // ROWS_PER_TASK))
    numbered = number_copies(df, occurrence="__copy")
    return (numbered.repartition(parts, *numbered.columns).sortWithinPartitions(*numbered.columns)
            .select(*df.columns).checkpoint())


def _numeric_label(df: DataFrame) -> DataFrame:
    return df.withColumn("__label", F.col(LABEL).cast("double"))


def fit_encoding(train: DataFrame) -> PipelineModel:
    return Pipeline(stages=encoding_stages()).fit(_stable_layout(train))


def encode_features(split_rows: DataFrame) -> DataFrame:
    """Label, split and feature vector (as an array) of every row, encoded as trained."""
    model = fit_encoding(split_rows.where(F.col("split") == "train"))
    return (model.transform(split_rows)
                 .select(LABEL, "split", vector_to_array(FEATURES).alias("features")))


def logistic_regression(max_iter: int = 1000) -> LogisticRegression:
    return LogisticRegression(featuresCol=FEATURES, labelCol="__label", maxIter=max_iter)


def random_forest(trees: int = 100, seed: int = 42) -> RandomForestClassifier:
    return RandomForestClassifier(featuresCol=FEATURES, labelCol="__label", numTrees=trees,
                                  seed=seed)


def fit_model(train: DataFrame, classifier) -> PipelineModel:
    """Fit encoding and classifier together on the training rows."""
    pipeline = Pipeline(stages=encoding_stages() + [classifier])
    return pipeline.fit(_numeric_label(_stable_layout(train)))


def score(model: PipelineModel, rows: DataFrame, threshold: float = 0.5,
          keep: list[str] | None = None) -> DataFrame:
    """``prob_desercion`` (probability of class 1) and ``prediccion`` (above ``threshold``)."""
    keep = list(rows.columns) if keep is None else keep
    scored = model.transform(rows)
    prob = vector_to_array("probability")[1]
    return scored.select(*keep, prob.alias("prob_desercion"),
                         (prob > F.lit(threshold)).cast("int").alias("prediccion"))


def train_and_score(split_rows: DataFrame, classifier, threshold: float = 0.5
                    ) -> tuple[PipelineModel, DataFrame]:
    """Fit on the ``train`` rows and score the ``test`` rows."""
    cols = [c for c in split_rows.columns if c != "split"]
    model = fit_model(split_rows.where(F.col("split") == "train").select(*cols), classifier)
    test = split_rows.where(F.col("split") == "test").select(*cols)
    return model, score(model, test, threshold)


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def slot_names(model: PipelineModel) -> list[str]:
    """Names of the feature slots: ``column=value`` for one-hot slots, else the column."""
    indexer = next(m for m in model.stages if hasattr(m, "labelsArray"))
    labels = dict(zip(indexer.getInputCols(), indexer.labelsArray))
    names = [f"{c}={v}" for c in CATEGORICAL for v in labels[c]]
    return names + list(NUMERIC)


def feature_importance(spark: SparkSession, model: PipelineModel, k: int = 20) -> DataFrame:
    """The ``k`` slots of highest importance in a fitted forest, ranked, ties by name."""
    forest = model.stages[-1]
    names = slot_names(model)
    weights = forest.featureImportances.toArray().tolist()
    # One row per feature slot: model metadata, bounded by the encoding size.
    rows = [(n, float(w)) for n, w in zip(names, weights)]
    imp = spark.createDataFrame(rows, "feature string, importance double")
    top = imp.orderBy(F.col("importance").desc(), F.col("feature").asc()).limit(k)
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return top.select(F.row_number().over(w).alias("rank"), "feature", "importance")
