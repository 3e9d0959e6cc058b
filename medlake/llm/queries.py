"""Ready-made jobs over the text and embedding tables: ``job(spark, folder)``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.llm.bpe import encode_and_decode
from medlake.llm.cover_trees import search_cover_trees
from medlake.llm.kmeans_tree import search_kmeans_tree
from medlake.llm.language_filters import fit_languages, predict_languages
from medlake.llm.packing import pack_texts
from medlake.llm.periodic_runs import collapse_runs
from medlake.llm.secret_forest import dictionary_words, find_secrets, fit_forest, planted_findings
from medlake.llm.simhash import near_duplicate_classes
from medlake.llm.token_records import read_token_records, write_token_records
from medlake.llm.vector_codes import compress_vectors
from medlake.llm.window_dedup import remove_repeated_windows
from medlake.llm.winnowing import find_benchmark_passages
from medlake.session import new_work_dir

WORD_END_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of at most 4096 tokens, one row per piece."""
    pieces = pack_texts(_table(spark, folder, "documents"), tokenizer_file(WORD_END_VOCABULARY), end_id=2)
    return pieces.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), F.col("example_tokens").alias("doc_tokens"),
                         "sequence_id", "offset")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count and digests of its ids and of the text they decode to."""
    coded = encode_and_decode(_table(spark, folder, "documents"), tokenizer_file(WORD_END_VOCABULARY))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash and the smallest document of its near-duplicate class."""
    classes = near_duplicate_classes(_table(spark, folder, "documents"))
    return classes.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                          "component_id")


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Documents written as token records in id order and read back from the files."""
    target = new_work_dir(spark, "token-records")
    shards = write_token_records(_table(spark, folder, "documents"), target, tokenizer_file(BYTE_VOCABULARY), end_id=0)
    return read_token_records(shards, target).select(
        F.col("id").alias("doc_id"), "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 50 words that an earlier document has."""
    kept = remove_repeated_windows(_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    model = fit_languages(docs.where("not held_out"))
    return predict_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where credentials stand in the documents, with a digest in place of each."""
    docs = _table(spark, folder, "documents")
    words = dictionary_words(docs)
    found = find_secrets(docs, fit_forest(planted_findings(docs), words), words)
    return found.select("doc_id", "start", "end", F.sha2("secret", 256).alias("secret_sha256"), "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth one, by inner product."""
    return search_kmeans_tree(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def highest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 highest integer inner products of every hundredth embedding, exactly."""
    return search_cover_trees(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words inside passages of ten words that a benchmark item has, and those items."""
    found = find_benchmark_passages(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def coded_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding in eight bytes, its coding error and that of all embeddings with its label."""
    coded, books = compress_vectors(_table(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
    entries = ",".join(str(x) for book in books for x in book.ravel())
    coded = coded.select("vec_id", "label", "codes", "error")
    errors = coded.groupBy("label").agg(F.try_sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", code.alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(entries.encode()).hexdigest()).alias("codebooks_sha256"))


def without_periodic_text(docs: DataFrame) -> DataFrame:
    """Each document's runs of repeating words, the most repeated one, and digests of the runs and of the text left."""
    runs = collapse_runs(docs.select("doc_id", "text"))
    most = F.array_sort("runs", lambda a, b: F.coalesce(*(F.when(x != y, F.when(x < y, -1).otherwise(1)) for x, y in (
        (b["length"] * a["period"], a["length"] * b["period"]), (a["start"], b["start"]), (a["period"], b["period"]))), F.lit(0)))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (runs.withColumn("most", F.get(most, F.lit(0)))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "most.*",
                    F.expr("1000 * most.length div most.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed_text", 256).alias("collapsed_sha256")))
