"""Language identification with one Bloom filter for all languages.

Each slot of the filter holds one bit per language, so the slots of an n-gram, taken
together, name every language that has it.  A text is in the language that knows most
of its n-grams, after taking off the hits that a filter so full gives by chance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlake.llm.added_columns import unused_name
from medlake.llm.rolling import Rolling, mix
from medlake.llm.text_batches import blocks_of_rows, release_worker_cache, stored

UNDETERMINED = "und"
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


@dataclass(frozen=True)
class Settings:
    """How the filter is learned.

    ``texts`` bounds the labelled texts read and ``grams`` the n-grams kept, both for each
    language, so the filter has one size however large the corpus is.  A language has an
    n-gram if it uses it at least ``share`` times as often as the language that uses it most.
    """

    size: int = 5
    texts: int = 20_000
    grams: int = 40_000
    share: float = 0.3
    slots: int = 1 << 20
    hashes: int = 3


def gram_hashes(text: str, size: int) -> np.ndarray:
    """Hashes of all n-grams of UTF-8 bytes of the lower-cased text between two spaces."""
    data = f" {text.lower()} ".ljust(size).encode()
    return mix(Rolling(_BYTES[np.frombuffer(data, np.uint8)]).windows(size))


class LanguageFilter:
    """A Bloom filter whose slots are sliced into languages, 64 to a row of whole numbers."""

    def __init__(self, languages: list[str], grams: np.ndarray, masks: np.ndarray, settings: Settings):
        self.languages, self.settings = languages, settings
        self.slots = np.zeros((len(masks), settings.slots), np.uint64)
        for at in self._places(grams):
            for row, mask in zip(self.slots, masks):
                np.bitwise_or.at(row, at, mask)
        self.bits = [(i // 64, np.uint64(1 << i % 64)) for i in range(len(languages))]
        fill = np.array([np.count_nonzero(self.slots[row] & bit) for row, bit in self.bits]) / settings.slots
        self.by_chance = fill ** settings.hashes

    def _places(self, grams: np.ndarray) -> Iterator[np.ndarray]:
        for _ in range(self.settings.hashes):
            yield (grams % np.uint64(self.settings.slots)).astype(np.int64)
            grams = mix(grams + np.uint64(1), 30)

    def predict(self, text: str) -> tuple[str, float]:
        """The language and the share of the text's n-grams that it knows."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        grams = gram_hashes(text, self.settings.size)
        masks = np.bitwise_and.reduce([self.slots[:, at] for at in self._places(grams)])
        hits = np.array([np.count_nonzero(masks[row] & bit) for row, bit in self.bits]) / len(grams)
        known = np.clip((hits - self.by_chance) / (1 - self.by_chance), 0, 1)
        best = int(np.argmax(known))
        return self.languages[best], float(known[best])


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  settings: Settings = Settings()) -> LanguageFilter:
    """Learn from labelled texts; rows without text or language are ignored."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    of = F.create_map(*(x for name in languages for x in (F.lit(name), F.lit(min(1.0, settings.texts / sizes[name]))))) \
        if languages else F.lit(None)
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < of[F.col("lang")] * 1_000_000) if languages else rows
    places = {name: i for i, name in enumerate(languages)}

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_worker_cache()
        for block, texts in blocks_of_rows(batches, text_at=0):
            names = np.array(block.column(1).to_pylist(), object)
            for name in set(names):
                grams, counts = np.unique(np.concatenate(
                    [gram_hashes(t, settings.size) for t, n in zip(texts, names) if n == name]), return_counts=True)
                yield pa.record_batch({"gram": grams.view(np.int64), "lang": np.full(len(grams), places[name]),
                                       "n": counts.astype(np.int64)})

    counts = stored(drawn.mapInArrow(task, "gram long, lang long, n long").groupBy("gram", "lang").agg(F.sum("n").alias("n")),
                    "gram-counts")
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    if not totals:
        return LanguageFilter([], np.zeros(0, np.uint64), np.zeros((0, 0), np.uint64), settings)
    rates = counts.groupBy("gram").agg(*(
        (F.coalesce(F.sum(F.when(F.col("lang") == i, F.col("n"))), F.lit(0)) / totals.get(i, 1)).alias(f"r{i}")
        for i in range(len(languages))))
    most = F.greatest(*(f"r{i}" for i in range(len(languages)))) if len(languages) > 1 else F.col("r0")
    top = rates.withColumn("most", most).orderBy(F.desc("most"), "gram").limit(settings.grams * len(languages))
    masks = []
    for begin in range(0, len(languages), 64):
        bits = [F.when(F.col(f"r{begin + i}") >= settings.share * F.col("most"), F.lit(1 << i if i < 63 else -1 << 63)).otherwise(F.lit(0))
                for i in range(min(64, len(languages) - begin))]
        masks.append(reduce(Column.bitwiseOR, bits).cast("long").alias(f"m{begin}"))
    kept = top.select("gram", *masks).toPandas()
    found = [kept[name].to_numpy(np.int64).view(np.uint64) for name in kept.columns]
    return LanguageFilter(languages, found[0], np.array(found[1:]), settings)


def predict_languages(docs: DataFrame, model: LanguageFilter, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), replacing columns of those names.

    A text that is null or has no letter is ``und`` with score 0; equal shares go to
    the language first in the alphabet.  Only the text decides.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = [shared.value.predict(t or "") for t in texts]
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    # not deterministic to the optimizer: a filter on the result would else predict every text twice
    found = unused_name(docs.columns, "_found")
    return docs.withColumn(found, predict.asNondeterministic()(text_col)).withColumns(
        {"lang_pred": F.col(found)["lang_pred"], "score": F.col(found)["score"]}).drop(found)
