"""Remove word passages that already occur in an earlier document.

Every window of ``window`` consecutive words gets a Rabin-Karp hash, and a window is
removed if the same hash starts in a document with a smaller id.  Counting every
window alone would shuffle many times the text, so windows are counted in two steps
that lose none:

1. Neighbouring windows that share their smallest gram form a run.  If all a run
   covers occurs in an earlier document, so do its windows.
2. Only where documents share a gram but not the whole run (the edges of passages)
   are single windows counted, in the first document that has the run.

Removed windows merge into maximal intervals of words.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlake.llm.repeated_runs import covered, cut_texts, keyed_texts, repeated_runs
from medlake.llm.rolling import Rolling, mix
from medlake.llm.text_batches import blocks_of_rows, stored, worker_cache

#: Words of the grams that label windows.
GRAM = 10
_WORDS_KEPT = 200_000
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > _WORDS_KEPT:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def word_hashes(text: str) -> np.ndarray:
    """One hash per word; words end at ASCII white space and are otherwise unchanged."""
    words = text.encode().split()
    known = worker_cache("word hashes", _WordHashes)
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def _windows(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Both hashes of each window in the asked runs."""
    for rows, texts in blocks_of_rows(batches, text_at=2):
        out = []
        for k, (text, runs) in enumerate(zip(texts, rows.column(3).to_pylist())):
            words = word_hashes(text)
            at = np.unique(np.concatenate([np.arange(r["start"], r["start"] + r["count"]) for r in runs]))
            out.append((Rolling(words).windows(window)[at], Rolling(mix(words, 29)).windows(window)[at],
                        at, np.full(len(at), k)))
        one, two, at, row = (np.concatenate(x) for x in zip(*out))
        yield pa.record_batch({"one": one.view(np.int64), "two": two.view(np.int64),
                               "id": rows.column(0).take(pa.array(row)),
                               "text_key": rows.column(1).take(pa.array(row)), "start": at})


def _repeated_windows(asked: DataFrame, window: int) -> DataFrame:
    """Count the asked runs' windows; return those that an earlier document has."""
    windows = stored(asked.mapInArrow(lambda b: _windows(b, window), "one long, two long, id long, text_key long, start long"),
                     "windows")
    first = windows.groupBy("one", "two").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where("last_id > first_id")
    return windows.join(first, ["one", "two"]).where("id > first_id").select("id", "text_key", "start")


def without_passages(text: str, removed: list[dict]) -> str:
    """The text without some stretches of words and the white space behind them (before them at its end)."""
    places, out, begin = [m.span() for m in _WORD.finditer(text)], [], 0
    for span in removed:
        first, after = span["start"], span["end"]
        if after < len(places):
            out.append(text[begin:places[first][0]])
            begin = places[after][0]
        else:
            out.append(text[begin:places[first - 1][1]] if first else "")
            begin = len(text)
    return "".join(out) + text[begin:]


def remove_repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50,
                            keep_layout: bool = False) -> DataFrame:
    """Add to every row what is left of its text and how many words were removed.

    New columns: ``n_words``, ``n_removed``, ``removed`` (maximal intervals of word
    positions, end excluded) and ``kept_text`` (the remaining words joined by one
    space, or with ``keep_layout`` the text as it was but for the passages and the white
    space behind them).  They replace columns of the same names.

    Windows are judged on the input.  Rows with equal ids do not remove each other's
    words; a row without an id counts as the last one.  Null texts have no words.
    """
    keyed, texts = keyed_texts(docs, id_col, text_col)
    spans = repeated_runs(texts, word_hashes, window, GRAM, lambda asked: _repeated_windows(asked, window))

    def cut(text: str, found: list | None) -> tuple:
        words = text.encode().split()
        total, removed, spans = len(words), 0, []
        if found is not None:
            starts, ends = covered(found, window)
            removed = int((ends - starts).sum())
            spans = [{"start": int(a), "end": int(b)} for a, b in zip(starts, ends)]
            if keep_layout:
                return total, removed, spans, without_passages(text, spans)
            words = [w for a, b in zip(np.append(0, ends), np.append(starts, total)) for w in words[a:b]]
        elif keep_layout:
            return total, 0, spans, text
        return total, removed, spans, b" ".join(words).decode()

    added = "n_words long, n_removed long, removed array<struct<start:long,end:long>>, kept_text string"
    return cut_texts(keyed.join(spans, ["_id", "_key"], "left"), docs.columns, text_col, added, cut)
