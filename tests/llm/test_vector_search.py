"""Vector searches against brute force, with odd vectors among the rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from medlake.llm.cover_trees import search_cover_trees
from medlake.llm.kmeans_tree import Settings, search_kmeans_tree


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    rows = (rng.normal(size=(12, 16))[rng.integers(0, 12, 900)] + 0.3 * rng.normal(size=(900, 16))).round(3)
    rows[100:400] = rows[100]  # copies
    return rows


def table(spark, vectors):
    odd = [(2000, None), (2020, [None] * 16), (2040, [float("nan")] * 16), (2060, [1.0]), (2080, []), (None, [0.5] * 16)]
    return spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)] + [(i, v, 0) for i, v in odd],
                                 "vec_id long, embedding array<double>, score int")


def nearest(vectors, query, k):
    scores = vectors @ vectors[query]
    order = np.lexsort((np.arange(len(vectors)), -scores.round(9)))
    return [int(i) for i in order if i != query][:k], scores


def test_cover_trees_are_exact(spark, vectors):
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in
           search_cover_trees(table(spark, vectors), "vec_id % 20 = 0", 10).collect()}
    whole = np.floor(vectors * 1024)
    want = {}
    for query in range(0, 900, 20):
        ids, scores = nearest(whole, query, 10)
        want |= {(query, r + 1): (i, int(scores[i])) for r, i in enumerate(ids)}
    assert got == want


def test_long_vectors_have_exact_products(spark):
    # Made-up vectors of length a million, whose products differ by less than doubles can tell.
    rows = [(i, [1e6 - (i % 7) / 1024, float(i % 3)]) for i in range(40)]
    got = search_cover_trees(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id = 0", 39).collect()
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows}
    want = sorted(((-sum(a * b for a, b in zip(whole[0], v)), i) for i, v in whole.items() if i), key=lambda p: p)
    assert [(-r["score"], r["vec_id"]) for r in sorted(got, key=lambda r: r["rank"])] == want


@pytest.mark.parametrize("search", [search_cover_trees, search_kmeans_tree])
def test_repeated_rows_count_once(spark, vectors, search):
    rows = table(spark, vectors[:60])
    assert sorted(search(rows.union(rows), "vec_id % 20 = 0", 10).collect()) == sorted(search(rows, "vec_id % 20 = 0", 10).collect())


def test_kmeans_tree_visiting_every_leaf_is_exact(spark, vectors):
    got = {(r["query_id"], r["rank"]): (r["vec_id"], round(r["score"], 9)) for r in search_kmeans_tree(
        table(spark, vectors), "vec_id % 20 = 0", 10, settings=Settings(leaf=40, recall=1.0, probes=900)).collect()}
    want = {}
    for query in range(0, 900, 20):
        ids, scores = nearest(vectors, query, 10)
        want |= {(query, r + 1): (i, round(float(scores[i]), 9)) for r, i in enumerate(ids)}
    assert got == want


def test_kmeans_tree_finds_nearly_all(spark, vectors):
    rows = search_kmeans_tree(table(spark, vectors), "vec_id % 20 = 0", 10, settings=Settings(leaf=40)).collect()
    found = {(r["query_id"], r["vec_id"]) for r in rows}
    want = {(q, i) for q in range(0, 900, 20) for i in nearest(vectors, q, 10)[0]}
    assert len(found & want) >= 0.9 * len(want)
    assert {r["query_id"] for r in rows} == set(range(0, 900, 20))


@pytest.mark.parametrize("search", [search_cover_trees, search_kmeans_tree])
def test_empty_table(spark, search):
    assert search(spark.createDataFrame([], "vec_id long, embedding array<float>"), "true", 5).count() == 0
