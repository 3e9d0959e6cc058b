"""Find passages of benchmark items in training texts, by winnowing.

A sliding window over a text keeps the smallest hash of the word grams inside it.  Two
texts that share a window keep the same gram there, so joining these fingerprints finds
every text with a shared window, while only a fraction of all grams is compared.  The
windows around a shared fingerprint are then compared word by word.

Everything is built from Spark's own functions and stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_words(text: Column) -> Column:
    """Runs of digits, lower-cased ASCII letters and all other characters outside ASCII; none for null."""
    parts = F.split(F.translate(text, _CAPITALS, _SMALL), _NOT_A_WORD)
    return F.coalesce(F.filter(parts, lambda word: word != ""), F.array().cast("array<string>"))


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often a loop inside refers to it."""
    return F.transform(F.array(value), body)[0]


def _at_each(count: Column, of: Callable[[Column], Column]) -> Column:
    """``of(0)`` to ``of(count - 1)``; null if the count is not positive."""
    return F.when(count > 0, F.transform(F.sequence(F.lit(0), count - 1), of))


def fingerprints(words: Column, window: int, gram: int) -> Column:
    """The smallest hash of ``gram`` consecutive words within every window of ``window`` words, null if there is none."""
    hashes = _at_each(F.size(words) - (gram - 1), lambda at: F.xxhash64(*(words[at + i] for i in range(gram))))
    width = window - gram + 1
    if width == 1:
        return hashes
    return _with(hashes, lambda h: _at_each(F.size(h) - (width - 1), lambda at: F.least(*(h[at + i] for i in range(width)))))


def _windows(words: Column, window: int, gram: int) -> Column:
    """Every window with its first word's place, the place after it, its fingerprint and its words."""
    return _with(fingerprints(words, window, gram), lambda marks: _at_each(F.size(marks), lambda at: F.struct(
        at.alias("start"), (at + window).alias("end"), marks[at].alias("mark"),
        F.array_join(F.slice(words, at + 1, window), " ").alias("content"))))


def _of_all_sizes(words: Column, of: Callable[[Column, int, int], Column], sizes: list[int], gram: int) -> Column:
    """``of`` windows of every size, in one array."""
    return _with(words, lambda w: F.flatten(F.array_compact(F.array(*(of(w, size, min(gram, size)) for size in sizes)))))


def _unused(columns: list[str], name: str) -> str:
    while name.lower() in {c.lower() for c in columns}:
        name += "_"
    return name


def find_benchmark_passages(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                            item_text_col: str = "text", window: int = 10, gram: int = 5) -> DataFrame:
    """Add to every row which of its words stand in a passage of a benchmark item.

    A passage is ``window`` consecutive words of an item, or all words of a shorter
    item.  New columns, replacing any of the same names: ``n_words``, ``n_hit`` (words
    inside a passage) and ``items`` (ids of the items whose passages occur, as sorted
    texts).  Null and empty texts have no words, items without words no passages, and
    an item without an id counts under the empty text.  Repeated rows all stay.
    """
    item_words = items.select(F.coalesce(F.col(item_id_col).cast("string"), F.lit("")).alias("item"),
                              split_words(F.col(item_text_col)).alias("words")).where(F.size("words") > 0)
    found = item_words.select(F.least(F.size("words"), F.lit(window)).alias("size")).distinct().collect()
    sizes = sorted(row["size"] for row in found)  # at most ``window`` numbers
    kept = [c for c in docs.columns if c not in ("n_words", "n_hit", "items")]
    n_words = F.size(split_words(F.col(text_col))).cast("long").alias("n_words")
    if not sizes:
        return docs.select(*kept, n_words, F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"))

    per_item = [F.when(F.least(F.size("words"), F.lit(window)) == size, _windows(F.col("words"), size, min(gram, size))) for size in sizes]
    passages = (item_words.select("item", F.explode(F.coalesce(*per_item)).alias("w"))
                .groupBy("w.mark", "w.content").agg(F.collect_set("item").alias("items")))

    # rows are told apart by two hashes of all their columns, whatever these are called or hold
    one, two = _unused(docs.columns, "_one"), _unused(docs.columns, "_two")
    row_key = [F.xxhash64(text_col, *_hashable(docs)), F.xxhash64(F.lit(1), text_col, *_hashable(docs))]
    keyed = docs.withColumns({one: row_key[0], two: row_key[1]})
    texts = keyed.select(F.col(one).alias("one"), F.col(two).alias("two"), F.col(text_col).alias("text"))
    words = split_words(F.col("text"))

    marks = F.array_distinct(_of_all_sizes(words, fingerprints, sizes, gram))
    suspects = (texts.select("one", "two", F.explode(marks).alias("mark"))
                .join(passages.select("mark").distinct(), "mark", "left_semi").select("one", "two").distinct())
    hits = (texts.join(suspects, ["one", "two"], "left_semi")
            .select("one", "two", F.explode(_of_all_sizes(words, _windows, sizes, gram)).alias("w"))
            .select("one", "two", "w.*").join(passages, ["mark", "content"])
            .groupBy("one", "two").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"),
                                       F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
            .select(F.col("one").alias(one), F.col("two").alias(two), _covered("spans").alias("n_hit"), "items"))
    return (keyed.select(*kept, one, two, n_words).join(hits, [one, two], "left")
            .select(*kept, "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def _hashable(docs: DataFrame) -> list[str]:
    """Columns of simple types, which tell rows of equal text apart."""
    return [name for name, kind in docs.dtypes if "<" not in kind and kind != "variant"]


def _covered(spans: str) -> Column:
    """Places inside at least one of the sorted spans."""
    start = F.struct(F.lit(0).alias("total"), F.lit(0).alias("reach"))
    return F.aggregate(spans, start, lambda done, span: F.struct(
        (done["total"] + F.greatest(span["end"] - F.greatest(span["start"], done["reach"]), F.lit(0))).alias("total"),
        F.greatest(done["reach"], span["end"]).alias("reach")), lambda done: done["total"])
