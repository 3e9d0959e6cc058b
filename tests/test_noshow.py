"""No-show features and models: SQL statements, sampling and split rules, model quality."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from medlake import jobs
from medlake.operators.groups import number_copies
from medlake.plans import noshow, noshow_model, scoring
from tests.compare import  largest_share
from tests.conftest import data_dir

SQL_JOBS = ["clean_features", "profile_nulls", "class_balance", "crosstab_by_label",
            "age_histogram", "quartiles_by_label", "top_categories"]


FEATURES = ("desercion int, cod_actividad string, anio_edad string, sexo string, "
            "cod_servicio string, cod_subactividad string, dia_semana int, mes int, "
            "es_fin_semana int")


def test_clean_ages(spark):
    rows = [(1, "91", age, "1", "A", "001", 1, 1, 0)
            for age in ["abc", "0", "110", "", None, " 34 ", "109", "1", "34.0", "007"]]
    got = sorted(r["anio_edad"] for r in
                 noshow.clean_features(spark.createDataFrame(rows, FEATURES)).collect())
    assert got == [1, 7, 34, 109]


def _multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_balanced_sample_quota_and_multiset(spark):
    rows = ([(1, "91", "30", "1", "A", "001", 1, 1, 0)] * 5 +       # one row repeated
            [(1, "91", str(a), "0", "B", "002", 2, 3, 0) for a in range(20, 40)] +
            [(0, "91", str(a), "1", "C", "003", 3, 4, 1) for a in range(1, 4)] +
            [(0, "96", "50", "1", "C", "003", 3, 4, 1)] * 4 +
            [(2, "91", "50", "1", "C", "003", 3, 4, 1)])
    df = spark.createDataFrame(rows, FEATURES)
    a = noshow.balanced_sample(df, n=10, seed=7)
    b = noshow.balanced_sample(df.repartition(5), n=10, seed=7)
    assert _multiset(a) == _multiset(b)
    per = Counter(r["desercion"] for r in a.collect())
    assert per == {1: 10, 0: 3}
    pool = _multiset(df.where("cod_actividad = '91'"))
    assert all(pool[k] >= v for k, v in _multiset(a).items())


def test_split_counts_and_stability(spark):
    clean = jobs.clean_features(spark, data_dir("sf0.01"))
    a = noshow.stratified_split(clean, 0.2, 42)
    b = noshow.stratified_split(clean.repartition(7).orderBy(F.rand(3)), 0.2, 42)
    assert _multiset(a) == _multiset(b)
    sizes = Counter(r["desercion"] for r in clean.collect())
    tests = Counter(r["desercion"] for r in a.where("split = 'test'").collect())
    for label, n in sizes.items():
        assert abs(tests[label] - 0.2 * n) <= 1
    assert a.count() == clean.count()
    assert _multiset(a.drop("split")) == _multiset(clean)


def test_encoding_slots(spark):
    split_rows = jobs.stratified_split(spark, data_dir("sf0.01"))
    train = split_rows.where("split = 'train'")
    encoded = noshow_model.encode_features(split_rows)
    vocab = {c: sorted(r[0] for r in train.select(c).distinct().collect())
             for c in noshow.CATEGORICAL}
    width = sum(len(v) for v in vocab.values()) + len(noshow.NUMERIC)
    lengths = {len(r["features"]) for r in encoded.collect()}
    assert lengths == {width}
    model = noshow_model.fit_encoding(train)
    assert noshow_model.slot_names(model)[:len(vocab["sexo"])] == [f"sexo={v}" for v in vocab["sexo"]]
    unseen = spark.createDataFrame([(1, "91", 40, "9", "ZZZ", "999", 1, 2, 0)],
                                   FEATURES.replace("anio_edad string", "anio_edad int"))
    vec = model.transform(unseen).select("features").first()[0].toArray().tolist()
    assert vec[:-4] == [0.0] * (width - 4) and vec[-4:] == [40.0, 1.0, 2.0, 0.0]


def _auc(df):
    return scoring.auc(df.select(F.col("desercion").alias("label"),
                                 F.col("prob_desercion").alias("score")))


def test_models_beat_chance_and_repeat(spark):
    folder = data_dir("sf0.01")
    lr = jobs.train_logistic(spark, folder)
    assert _auc(lr) >= 0.62
    rf = jobs.train_forest(spark, folder)
    assert _auc(rf) >= 0.62
    again = jobs.train_forest(spark, folder)
    assert _multiset(rf) == _multiset(again)
    probs = [r["prob_desercion"] for r in rf.collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)


def test_saved_forest_scores_identically(spark):
    folder = data_dir("sf0.01")
    path, _ = jobs.fit_forest(spark, folder)
    first = jobs.score_appointments(spark, folder, model_path=path)
    second = jobs.score_appointments(spark, folder, model_path=path)
    assert _multiset(first) == _multiset(second)
    assert first.count() == jobs.clean_features(spark, folder).count()
    assert _auc(first) >= 0.62
    imp = noshow_model.feature_importance(spark, noshow_model.load_model(path), 10_000)
    weights = [r["importance"] for r in imp.collect()]
    assert all(w >= 0 for w in weights) and abs(sum(weights) - 1.0) < 1e-9
    top5 = {r["feature"] for r in imp.where("rank <= 5").collect()}
    assert top5 & {"es_fin_semana", "anio_edad"}


def test_split_does_not_gather_a_class_in_one_task(spark, shuffled_joins):
    rows = spark.range(4000).select((F.col("id") % 2).cast("int").alias("desercion"), F.col("id").alias("anio_edad"))
    split = noshow.stratified_split(rows, 0.2)
    assert largest_share(split) < 0.25
    assert {(r["desercion"], r["split"]): r["count"] for r in split.groupBy("desercion", "split").count().collect()} == {
        (label, part): n for label in (0, 1) for part, n in (("train", 1600), ("test", 400))}


def test_rows_are_dealt_out_before_their_copies_are_counted(spark, capsys):
    rows = spark.range(0, 300_000, 1, 1).select((F.col("id") % 299_000).alias("a"))
    numbered = number_copies(rows)
    numbered.explain()
    reading_task = capsys.readouterr().out.rsplit("Exchange", 1)[1]
    assert "Range" in reading_task and "Aggregate" not in reading_task
    assert {r["occurrence"]: r["count"] for r in numbered.groupBy("occurrence").count().collect()} == {1: 299_000, 2: 1_000}
