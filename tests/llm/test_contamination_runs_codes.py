"""Benchmark passages, runs of repeating words and vector codes against brute force."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest

from medlake.llm.periodic_runs import collapse_runs, find_runs
from medlake.llm.vector_codes import compress_vectors
from medlake.llm.winnowing import find_benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
CAPITALS = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(CAPITALS))


def passages_by_hand(docs: list, items: list, window: int) -> list[tuple]:
    known: dict[tuple, set] = {}
    for item, text in items:
        words = words_of(text)
        size = min(window, len(words))
        for at in range(len(words) - size + 1 if size else 0):
            known.setdefault(tuple(words[at:at + size]), set()).add("" if item is None else str(item))
    out = []
    for key, text in docs:
        words, hit, found = words_of(text), set(), set()
        for size in {len(p) for p in known}:
            for at in range(len(words) - size + 1):
                if ids := known.get(tuple(words[at:at + size])):
                    hit.update(range(at, at + size))
                    found |= ids
        out.append((key, len(words), len(hit), sorted(found)))
    return out


def test_benchmark_passages_match_brute_force(spark):
    rng = random.Random(4)

    def some(n):
        return [rng.choice("a b c D É 7 日本 x1".split()) for _ in range(n)]

    items = [(n, " ".join(some(rng.randint(1, 40)))) for n in range(30)]
    items += [(3, "one two three"), (None, "Short item"), (50, None), (51, " .-! "), (52, items[0][1])]
    docs = []
    for n in range(150):
        words = some(rng.randint(0, 60))
        if n % 3 == 0:
            source = words_of(rng.choice(items[:30])[1])
            at = rng.randrange(len(source))
            words[5:5] = source[at:at + rng.randint(5, 25)]
        docs.append((n, rng.choice([" ", "\n", ", ", "--"]).join(words)))
    docs += [(200, None), (201, ""), (202, "..."), (203, "a ONE, two\x00three b short-ITEM"), (0, docs[0][1]), (None, docs[3][1])]
    # columns that the result or the plan might use themselves
    table = spark.createDataFrame([(*d, 1, "kept", [1]) for d in docs], "doc_id int, text string, n_hit int, _one string, words array<int>")
    rows = find_benchmark_passages(table, spark.createDataFrame(items, "item_id int, text string"), window=4, gram=2)
    assert {r["_one"] for r in rows.collect()} == {"kept"}
    got = [(r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in rows.collect()]
    assert sorted(got, key=str) == sorted(passages_by_hand(docs, items, 4), key=str)


def test_benchmark_passages_of_the_tables(spark, sf001):
    docs, items = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "benchmark"))
    got = find_benchmark_passages(docs, items).select("doc_id", "n_words", "n_hit", "items").collect()
    expected = passages_by_hand(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect(), 10)
    assert sorted(map(tuple, got)) == sorted(expected)
    assert any(row[2] for row in expected)


def test_benchmark_passages_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id int, text string")
    items = spark.createDataFrame([(1, None)], "item_id int, text string")
    assert [tuple(r) for r in find_benchmark_passages(docs, items).collect()] == [(1, "a b c", 3, 0, [])]
    assert find_benchmark_passages(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0


def runs_by_hand(words: list[int], shortest: int, repeats: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // repeats + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if length >= max(shortest, repeats * period):
                found.setdefault((at, length), period)
            at = end + 1
    return sorted(((*run, period) for run, period in found.items()), key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("shortest,repeats", [(24, 3), (6, 3), (4, 2), (10, 2)])
def test_runs_match_brute_force(shortest, repeats):
    rng, total = random.Random(shortest), 0
    for _ in range(800):
        words: list[int] = []
        while len(words) < rng.randint(0, 160):
            if rng.random() < 0.5:
                words += [rng.randint(0, rng.choice([1, 3, 40])) for _ in range(rng.randint(1, 20))]
            else:
                unit = [rng.randint(0, rng.choice([1, 2, 9])) for _ in range(rng.randint(1, 9))]
                words += (unit * 12)[:rng.randint(1, 70)]
        expected = runs_by_hand(words, shortest, repeats)
        assert find_runs(np.array(words, np.int64), shortest, repeats) == expected
        total += len(expected)
    assert total > 200


def test_a_very_long_periodic_text_is_one_run():
    assert find_runs(np.arange(300_000) % 7000) == [(0, 300_000, 7000)]


def test_collapsed_texts_keep_one_period(spark):
    docs = [(1, "Say: " + "a b\tc\n" * 10 + "end"), (2, None), (3, ""), (4, " no  repeats "), (1, "x " * 24), (5, "x " * 23)]
    table = spark.createDataFrame([(*d, "old") for d in docs], "doc_id int, text string, runs string")
    got = {(r["doc_id"], r["text"]): (r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed_text"]) for r in collapse_runs(table).collect()}
    assert got == {(1, docs[0][1]): (32, [(1, 30, 3)], "Say: a b c end"), (2, None): (0, [], ""), (3, ""): (0, [], ""),
                   (4, " no  repeats "): (2, [], "no repeats"), (1, "x " * 24): (24, [(0, 24, 1)], "x"),
                   (5, "x " * 23): (23, [], " ".join("x" * 23))}
    assert collapse_runs(table.limit(0)).count() == 0


def codes_by_hand(rows: list, parts: int, entries: int, rounds: int, scale: int) -> tuple[list, list]:
    """The same rule in plain Python integers."""
    rows = sorted((key, [math.floor(scale * x) for x in v]) for key, v in rows)
    width = len(rows[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for _, v in rows] for p in range(parts)]
    books = [own[:entries] for own in cut]

    def nearest(point, book):
        return min((sum((a - b) ** 2 for a, b in zip(point, e)), n) for n, e in enumerate(book))

    for _ in range(rounds):
        for own, book in zip(cut, books):
            filed = [nearest(point, book)[1] for point in own]
            for n in set(filed):
                members = [point for point, f in zip(own, filed) if f == n]
                book[n] = [sum(x) // len(members) for x in zip(*members)]
    out = []
    for at, (key, _) in enumerate(rows):
        away, codes = zip(*(nearest(own[at], book) for own, book in zip(cut, books)))
        out.append((key, list(codes), sum(away) if sum(away) < 1 << 63 else None))
    return out, books


@pytest.mark.parametrize("entries,large", [(16, False), (70, False), (5, True)])
def test_vector_codes_match_brute_force(spark, entries, large):
    rng = random.Random(entries)
    rows = [(n, [float(rng.randint(-3, 3)) / 7 + rng.choice([0.0, rng.gauss(0, 1)]) for _ in range(6)]) for n in range(250)]
    rows += [(n, rows[9][1]) for n in range(250, 260)] + [rows[20]]  # ties and a repeated row
    if large:
        rows += [(2, [1e30] * 6), (300, [-1e200, 0.0, 1.0, 2.0, 3.0, 4.0]), (301, [5e4] * 6)]
    odd = [(400, None), (401, []), (402, [1.0]), (403, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (404, [math.nan] * 6), (405, [math.inf] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame([(*r, "old") for r in rows + odd], "vec_id long, embedding array<double>, error string").repartition(5)
    coded, books = compress_vectors(table, parts=3, entries=entries, rounds=3, scale=64)
    expected, expected_books = codes_by_hand(rows, 3, entries, 3, 64)
    assert [[[int(x) for x in e] for e in book] for book in books] == expected_books
    got = [(r["vec_id"], r["codes"], r["error"]) for r in coded.collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_vector_codes_of_an_empty_table(spark):
    coded, books = compress_vectors(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>"))
    assert (coded.count(), books) == (0, [])
