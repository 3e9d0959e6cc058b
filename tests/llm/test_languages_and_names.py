"""Languages beyond one row of bits, letterless texts, and columns that are called like the operators' own."""

from __future__ import annotations

import pytest

from medlake.llm.language_filters import fit_languages, predict_languages
from medlake.llm.secret_forest import redact_secrets
from medlake.llm.window_dedup import remove_repeated_windows


def test_more_languages_than_bits(spark):
    # Seventy made-up languages, each with words of its own.
    def text(n, k):
        return " ".join(f"{chr(97 + n % 26)}{chr(97 + n // 26)}{chr(97 + (n * 7 + i) % 26)}o{chr(97 + (i + k) % 5)}" for i in range(40))

    rows = [(text(n, k), f"l{n:02}") for n in range(70) for k in range(3)]
    model = fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    found = predict_languages(spark.createDataFrame([(text(n, 4), f"l{n:02}") for n in range(70)], "text string, lang string"), model)
    assert found.where("lang <> lang_pred").count() == 0


def test_texts_without_a_letter(spark):
    model = fit_languages(spark.createDataFrame([("some words", "en")], "text string, lang string"))
    rows = [("½ ²",), ("12 _ !",), ("Ⅷ",), (None,), ("",), ("ª",)]
    got = {r["text"]: r["lang_pred"] for r in predict_languages(spark.createDataFrame(rows, "text string"), model).collect()}
    assert got == {"½ ²": "und", "12 _ !": "und", "Ⅷ": "und", None: "und", "": "und", "ª": "en"}


@pytest.mark.parametrize("use", [
    remove_repeated_windows,
    lambda docs: redact_secrets(docs, docs.sparkSession.createDataFrame([], "doc_id long, text_key long, secret string")),
    lambda docs: predict_languages(docs, fit_languages(docs.selectExpr("text", "'en' as lang")))])
def test_columns_of_any_name_stay(spark, use):
    names = ["_id", "_key", "_runs", "_text", "_found", "_rest", "_secrets", "a.b"]
    rows = [(1, "some words", *names), (None, None, *names), (3, "", *names)]
    docs = spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *(f"`{n}` string" for n in names)]))
    got = use(docs).select("doc_id", "text", *(f"`{n}`" for n in names)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(rows, key=str)
