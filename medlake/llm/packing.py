"""Pack examples into training sequences under several limits at once.

A sequence has room for so many tokens, segments and loss-bearing tokens.  Each
task fills one sequence at a time from a small pool of waiting examples: of those
that fit, the one whose needs have the largest dot product with the room left goes
next, so an example that is heavy in what the sequence still has plenty of is
preferred.  When none fits whole, one is cut to fill the rest.

Tasks pack what they read, without a shuffle; a sequence never mixes tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlake.llm.text_batches import blocks_of_rows
from medlake.llm.word_cache import word_encoder

#: Examples a task holds back to choose from.
POOL = 256


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096


class SequencePacker:
    """Packs a stream of ``(key, ids, loss_from)`` into ``(key, ids, start, end, sequence, offset)``.

    Tokens from ``loss_from`` on bear loss.  A finished sequence either has
    ``limits.tokens`` tokens or a power of two of them, so it needs no padding;
    what is over goes back to the pool.
    """

    def __init__(self, limits: Limits, first_sequence: int = 0):
        if min(limits.tokens, limits.segments, limits.loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")
        self.limits, self.sequence = limits, first_sequence
        self.room = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.waiting: list[tuple] = []          # (key, ids, loss_from, start, end)
        self.needs = np.zeros((0, 3))

    @staticmethod
    def _need(item: tuple) -> tuple[int, int, int]:
        _, _, loss_from, start, end = item
        return end - start, 1, max(0, end - max(start, loss_from))

    def add(self, items: list[tuple]) -> None:
        items = [i for i in items if i[4] > i[3]]
        if items:
            self.waiting += items
            self.needs = np.vstack([self.needs, np.array([self._need(i) for i in items], float)])

    def _take(self, at: int) -> tuple:
        """Remove one waiting example; the last one moves to its place."""
        item, last = self.waiting[at], self.waiting.pop()
        if at < len(self.waiting):
            self.waiting[at], self.needs[at] = last, self.needs[-1]
        self.needs = self.needs[:-1]
        return item

    def _cut(self, item: tuple, left: np.ndarray) -> int:
        """Where an example that does not fit must end."""
        _, _, loss_from, start, end = item
        return int(min(end, start + left[0], max(start, loss_from) + left[2]))

    def fill(self) -> list[tuple]:
        """One sequence's pieces from the pool."""
        left, pieces = self.room.copy(), []
        while self.waiting and left.min() >= 1:
            liking = (self.needs / self.room) @ (left / self.room)
            fits = (self.needs <= left).all(axis=1)
            at = int(np.argmax(np.where(fits, liking, -1.0) if fits.any() else liking))
            item = self._take(at)
            end = self._cut(item, left)
            piece, rest = (*item[:4], end), (*item[:3], end, item[4])
            self.add([rest])
            pieces.append(piece)
            left -= self._need(piece)
        total = int(self.room[0] - left[0])
        keep = total if total == self.limits.tokens else 1 << (total.bit_length() - 1)
        out, offset = [], 0
        for key, ids, loss_from, start, end in pieces:
            stop = min(end, start + keep - offset)
            if stop > start:
                out.append((key, ids, start, stop, self.sequence, offset))
                offset += stop - start
            self.add([(key, ids, loss_from, stop, end)])
        self.sequence += 1
        return out

    def pack(self, items: Iterable[tuple]) -> Iterator[tuple]:
        for key, ids, loss_from in items:
            self.add([(key, ids, loss_from, 0, len(ids))])
            while len(self.waiting) >= POOL:
                yield from self.fill()
        while self.waiting:
            yield from self.fill()


def pack_texts(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str = "doc_id",
               text_col: str = "text", prompt_col: str | None = None,
               limits: Limits = Limits()) -> DataFrame:
    """Pieces of encoded texts, each with its place in a training sequence.

    A text's ids end with ``end_id``.  ``prompt_col`` names a text put before it
    whose tokens bear no loss (instruction data); without it every token does.
    Null texts are empty, so they have the end id alone.  Repeated rows are packed
    as often as they occur, other columns are left out, and an empty table gives
    no pieces.

    Returns ``id_col``, ``start`` (the example's ids before the piece), ``ids``
    (little-endian unsigned 32-bit), ``example_tokens``, ``sequence_id``
    (unique over the table) and ``offset`` (ids before the piece in its sequence).
    """
    columns = [F.col(id_col).alias("id"), F.col(text_col).alias("text"),
               (F.col(prompt_col) if prompt_col else F.lit(None).cast("string")).alias("prompt")]
    kind = docs.schema[id_col].dataType.simpleString()

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        keys: pa.DataType | None = None

        def examples():
            nonlocal keys
            for rows, texts in blocks_of_rows(batches):
                keys = rows.column(0).type
                prompts = encoder.encode([p or "" for p in rows.column(2).to_pylist()])
                for key, prompt, ids in zip(rows.column(0).to_pylist(), prompts, encoder.encode(texts)):
                    yield key, np.concatenate([prompt, ids, [end_id]]).astype("<u4"), len(prompt)

        packer = SequencePacker(limits, TaskContext.get().partitionId() << 40)
        held: list[tuple] = []
        for piece in packer.pack(examples()):
            held.append(piece)
            if len(held) == 2_000:
                yield _as_batch(held, keys)
                held = []
        if held:
            yield _as_batch(held, keys)

    return (docs.select(*columns)
            .mapInArrow(task, f"id {kind}, start long, ids binary, example_tokens long, "
                              "sequence_id long, offset long")
            .withColumnRenamed("id", id_col))


def _as_batch(pieces: list[tuple], keys: pa.DataType) -> pa.RecordBatch:
    return pa.record_batch({
        "id": pa.array([p[0] for p in pieces], keys),
        "start": pa.array([p[2] for p in pieces], pa.int64()),
        "ids": pa.array([p[1][p[2]:p[3]].tobytes() for p in pieces], pa.binary()),
        "example_tokens": pa.array([len(p[1]) for p in pieces], pa.int64()),
        "sequence_id": pa.array([p[4] for p in pieces], pa.int64()),
        "offset": pa.array([p[5] for p in pieces], pa.int64())})
