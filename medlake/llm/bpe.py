"""Byte-pair encoding and decoding in batched numpy rounds.

The symbols of many words lie in one flat array.  A round looks up every pair of
neighbours by binary search over the vocabulary's sorted pair keys, takes each
word's lowest rank (the leftmost of equals) and merges that pair in all words at
once; words without a known pair are done.  Each distinct word of a task is merged
once and remembered.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlake.llm.text_batches import blocks_of_rows, worker_cache
from medlake.llm.word_cache import PLAIN_WORD, plain_letters

#: Distinct words a Python worker remembers before it starts over.
WORDS_KEPT = 600_000
_NONE = np.int64(1) << 62


def bpe_codec(path: str) -> BpeCodec:
    """The codec of one tokenizer file, kept for the life of the Python worker."""
    return worker_cache(("pairs", path), lambda: BpeCodec(path))


class BpeCodec:
    """Encodes and decodes with a ``tokenizers`` JSON file of a word-end byte-pair model.

    The file's own normalizer and word splitter prepare each word; the merges are
    done here.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, self.library = spec["model"], Tokenizer.from_file(path)
        if spec["decoder"] is not None or not model["end_of_word_suffix"]:
            raise ValueError("a vocabulary with word ends and no decoder is needed")
        self.ids, self.suffix = model["vocab"], model["end_of_word_suffix"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = {**{i: t for t, i in self.ids.items()}, **{i: t for t, i in self.added.items()}}
        self.names = np.array([names.get(i, "") for i in range(max(names) + 1)], object)
        self.width = np.int64(len(self.names))
        left, right, made = (np.array(x, np.int64) for x in zip(
            *((self.ids[a], self.ids[b], self.ids[a + b]) for a, b in model["merges"])))
        keys = left * self.width + right
        order = np.argsort(keys)
        self.keys, self.rank, self.made = keys[order], order.astype(np.int64), made[order]
        letters = [t for t in self.ids if len(t) == 1]
        self.letter_ids, self.last_letter_ids = np.zeros((2, max(map(ord, letters)) + 1), np.int64)
        for c in letters:
            self.letter_ids[ord(c)], self.last_letter_ids[ord(c)] = self.ids[c], self.ids[c + self.suffix]
        self.split_added = re.compile("(" + "|".join(map(re.escape, self.added)) + ")")
        self.letters = {**plain_letters(self.library), ord("."): ".", ord(","): ","}
        self.kept: dict[str, bytes] = {}

    def _pieces(self, word: str) -> list[str]:
        """The word's pieces after normalizing, in byte letters."""
        if plain := PLAIN_WORD.fullmatch(word):
            return [p.translate(self.letters) for p in plain.groups() if p]
        normal = self.library.normalizer.normalize_str(word)
        return [piece for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(normal)]

    def merge(self, pieces: list[str]) -> list[np.ndarray]:
        """Ids of each piece."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        codes = np.frombuffer("".join(pieces).encode("utf-32-le"), "<u4")
        flat = self.letter_ids[codes]
        last = np.cumsum(sizes) - 1
        flat[last] = self.last_letter_ids[codes[last]]
        words, out = np.arange(len(pieces)), [None] * len(pieces)
        while len(flat):
            ends = np.cumsum(sizes)
            begins = ends - sizes
            pair = flat * self.width + np.append(flat[1:], 0)
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            known = self.keys[at] == pair
            known[ends - 1] = False
            # rank first, then place: the least is the leftmost pair of the lowest rank
            order = np.where(known, self.rank[at] << 32 | np.arange(len(flat)), _NONE)
            best = np.minimum.reduceat(order, begins)
            done = best == _NONE
            for k in np.flatnonzero(done):
                out[words[k]] = flat[begins[k]:ends[k]]
            here = best[~done] & 0xFFFFFFFF
            flat[here] = self.made[at[here]]
            stay = np.repeat(~done, sizes)
            stay[here + 1] = False
            flat, sizes, words = flat[stay], sizes[~done] - 1, words[~done]
        return out

    def _learn(self, words: list[str]) -> None:
        pieces = [self._pieces(w) for w in words]
        fresh = list({p for row in pieces for p in row})
        merged = dict(zip(fresh, (ids.astype("<i4").tobytes() for ids in self.merge(fresh))))
        for word, row in zip(words, pieces):
            self.kept[word] = b"".join(map(merged.__getitem__, row))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, special tokens found in it included."""
        rows = []
        for text in texts:
            parts = self.split_added.split(text) if "<" in text or len(self.added) > 2 else [text]
            words: list[str] = []
            for k, part in enumerate(parts):
                words += [part] if k % 2 else part.replace("\n", " ").split(" ")
            rows.append(words)
        if len(self.kept) > WORDS_KEPT:
            self.kept = {}
        for token, number in self.added.items():
            self.kept[token] = np.array([number], "<i4").tobytes()
        missing = list(set().union(*rows).difference(self.kept))
        for at in range(0, len(missing), 50_000):
            self._learn(missing[at:at + 50_000])
        return [np.frombuffer(b"".join(map(self.kept.__getitem__, row)), "<i4") for row in rows]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' texts joined by spaces, as this kind of vocabulary decodes."""
        return " ".join(self.names[ids])


def encode_and_decode(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Each text's ids and what they decode to.

    Returns ``id_col``, ``ids`` (array of int) and ``decoded``.  Null and empty
    texts have no ids and decode to the empty text; repeated rows are returned as
    often as they occur; other columns are left out.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = bpe_codec(tokenizer_path)
        for rows, texts in blocks_of_rows(batches):
            ids = codec.encode(texts)
            ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            flat = np.concatenate(ids).astype(np.int32)
            yield pa.record_batch({
                "id": rows.column(0),
                "ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                "decoded": pa.array([codec.decode(x) for x in ids], pa.string())})

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(task, f"id {kind}, ids array<int>, decoded string")
            .withColumnRenamed("id", id_col))
