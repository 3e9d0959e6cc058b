"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns what the next one works on;
between stages the documents are written and read again.  All stages but the last
return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.llm.language_filters import UNDETERMINED, fit_languages, predict_languages
from medlake.llm.packing import pack_texts
from medlake.llm.queries import WORD_END_VOCABULARY, tokenizer_file
from medlake.llm.repeated_runs import keyed_texts, own_columns
from medlake.llm.secret_forest import dictionary_words, find_secrets, fit_forest, planted_findings, redact_secrets
from medlake.llm.simhash import near_duplicate_classes
from medlake.llm.text_batches import stored
from medlake.llm.window_dedup import remove_repeated_windows


def _wrapped(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all columns as ``own``, so that none clashes with those that an operator adds."""
    return docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("own"))


def _unwrapped(rows: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, some of them changed."""
    return rows.select(*(changed.get(c, F.col("own")[c] if c != "text" else F.col(c)).alias(c) for c in docs.columns))


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in no language (null, empty or without a letter) and label those without one.

    Without any labelled document no language can be learned; texts with a letter then stay as undetermined.
    """
    model = fit_languages(docs)
    in_language = F.col("lang_pred") != UNDETERMINED if model.languages else F.col("text").rlike(r"\p{L}")
    found = predict_languages(_wrapped(docs), model).where(in_language)
    return _unwrapped(found, docs, lang=F.coalesce("own.lang", "lang_pred"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group; repeated rows count once.

    A document without an id counts as the last one; texts of equal ids are told apart.
    """
    keyed = keyed_texts(docs, "doc_id", "text")[0].withColumn("_row", F.struct("_id", "_key"))
    classes = near_duplicate_classes(keyed, "_row", "_text", shingle_words=4, max_bits=4)
    copies = classes.where("_row <> component_id").select("_row")
    return keyed.join(copies, "_row", "left_anti").dropDuplicates(["_row"]).select(own_columns(docs.columns, "text"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words that an earlier document has; documents with nothing else go.

    What is left keeps its line breaks.
    """
    cut = remove_repeated_windows(_wrapped(docs), keep_layout=True).where("n_removed = 0 or n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return _unwrapped(cut, docs, text=text, n_chars=F.length(text).cast("long"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    words = dictionary_words(docs)
    secrets = find_secrets(docs, fit_forest(planted_findings(docs), words), words)
    return redact_secrets(docs, secrets).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all documents into training sequences of at most 4096 tokens."""
    return pack_texts(docs, tokenizer_file(WORD_END_VOCABULARY), end_id=2)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
