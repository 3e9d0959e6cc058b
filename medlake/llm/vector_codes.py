"""Compress vectors to a few bytes: each part of a vector becomes the index of the nearest codebook entry.

The nearest entry is found by slicing and intersecting.  Per dimension the entries'
coordinates are sorted, and a mask tells which entries stand before each place.  The
distance to one likely entry is a radius; the range within it on a dimension is the
difference of two masks, and the dimensions' masks ANDed leave the few entries worth an
exact distance.  No nearer entry can lie outside.

All arithmetic is on whole numbers, so results do not depend on how rows are spread.
Each round reads the vectors once and brings back only sums per codebook entry.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from medlake.llm.nearest_blocks import usable_vectors

#: Whole numbers up to this size have squared distances that fit 64 bits in any usual dimension.
_SMALL = 1 << 24
_LIMB = 30


def whole_numbers(values: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * x)``, as Python's unbounded integers if any is large."""
    if not values.size or np.abs(values).max() * scale < _SMALL:
        return np.floor(values * scale).astype(np.int64)
    return np.array([math.floor(Fraction(x) * scale) for x in values.ravel().tolist()], object).reshape(values.shape)


def _squared(points: np.ndarray, entry: np.ndarray) -> np.ndarray:
    """Exact squared distances to an entry, or from each point to an entry of its own."""
    away = points - entry
    return (away * away).sum(axis=1)


class Codebook:
    """The entries of one part, sorted along every dimension."""

    def __init__(self, entries: np.ndarray):
        count, width = entries.shape
        small = np.array([np.abs(entry).max(initial=0) < _SMALL for entry in entries])
        self.entries = [entry.astype(np.int64) if fits else entry for entry, fits in zip(entries, small)]
        near = np.clip(entries, -(1 << 62), 1 << 62).astype(float)
        order = np.argsort(near, axis=0, kind="stable")
        self.sorted = np.take_along_axis(near, order, 0)
        self.before = np.zeros((width, -(-count // 64), count + 1), np.uint64)
        for at, row in enumerate(order):
            self.before[:, :, at + 1] = self.before[:, :, at]
            self.before[np.arange(width), row // 64, at + 1] |= np.uint64(1) << (row % 64).astype(np.uint64)
        #: Entries that can set a radius, along the dimension on which they differ most.
        usual = near[small]
        self.widest = int(np.argmax(np.ptp(usual, axis=0))) if len(usual) and width else None
        if self.widest is not None:
            self.usual = usual[np.argsort(usual[:, self.widest], kind="stable")].astype(np.int64)

    def candidates(self, points: np.ndarray) -> np.ndarray:
        """Masks (by 64 entries, by point) of the entries in the box around each point that holds the nearest one."""
        likely = np.searchsorted(self.usual[:, self.widest], points[:, self.widest])
        likely = self.usual[np.minimum(likely, len(self.usual) - 1)]
        radius = np.sqrt(_squared(points, likely)) + 0.5  # more than any rounding of the root
        masks = np.full((self.before.shape[1], len(points)), ~np.uint64(0))
        for at, before in enumerate(self.before):
            low = np.searchsorted(self.sorted[:, at], points[:, at] - radius, "left")
            high = np.searchsorted(self.sorted[:, at], points[:, at] + radius, "right")
            masks &= before[:, high] & ~before[:, low]
        return masks

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each point, ties to the lower index, and its squared distance."""
        sliced = points.dtype != object and self.widest is not None
        if sliced:
            masks = self.candidates(points)
        else:
            points = points.astype(object)
        index, least = np.zeros(len(points), np.int64), np.full(len(points), -1, points.dtype)
        for entry, values in enumerate(self.entries):
            at = np.flatnonzero(masks[entry // 64] >> np.uint64(entry % 64) & np.uint64(1)) if sliced else np.arange(len(points))
            away = _squared(points[at], values)
            if sliced and away.dtype == object:  # a far entry: never the nearest beyond 62 bits
                away = np.minimum(away, 1 << 62).astype(np.int64)
            nearer = (least[at] < 0) | (away < least[at])
            index[at[nearer]], least[at[nearer]] = entry, away[nearer]
        return index, least


def _parts(size: int, parts: int) -> list[slice]:
    edges = [size * part // parts for part in range(parts + 1)]
    return [slice(a, b) for a, b in zip(edges, edges[1:])]


def _points(column: pa.Array, size: int, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows that take part and their vectors as whole numbers, those with large components apart."""
    rows = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(column), size), False).to_numpy(zero_copy_only=False))
    values = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
    finite = np.isfinite(values).all(axis=1)
    large = np.abs(values).max(axis=1, initial=0) * scale >= _SMALL
    for some in (finite & ~large, finite & large):
        if some.any():
            yield rows[some], whole_numbers(values[some], scale)


def _sums(batches: Iterable[pa.RecordBatch], books: list[Codebook], parts: list[slice], size: int, scale: int
          ) -> Iterator[pa.RecordBatch]:
    """Sums of a task's parts by entry and component, the count last, in limbs that 64 bits can add up."""
    totals = [np.zeros((len(book.entries), book.sorted.shape[1] + 1), object) for book in books]
    for batch in batches:
        for _, points in _points(batch.column(0), size, scale):
            for book, part, total in zip(books, parts, totals):
                index, _ = book.nearest(points[:, part])
                for entry in np.unique(index):
                    own = points[index == entry, part]
                    total[entry] += np.append(own.sum(axis=0).astype(object), len(own))
    out = []
    for part, total in enumerate(totals):
        for (entry, place), value in np.ndenumerate(total):
            sign, value, limb = (1 if value > 0 else -1), abs(int(value)), 0
            while value:
                out.append((part, entry, place, limb, sign * (value & (1 << _LIMB) - 1)))
                value, limb = value >> _LIMB, limb + 1
    columns = np.array(out, np.int64).reshape(-1, 5).T
    yield pa.record_batch(dict(zip(("part", "entry", "place", "limb", "total"), columns)))


def fit_codebooks(vectors: DataFrame, id_col: str, vector_col: str, parts: int, entries: int, rounds: int, scale: int
                  ) -> list[np.ndarray]:
    """One array of entries for each part, from the vectors of the smallest ids on; none without vectors."""
    first = usable_vectors(vectors, id_col, vector_col).orderBy("id", "vector").limit(entries).collect()
    if not first:
        return []
    start = whole_numbers(np.array([row["vector"] for row in first], float), scale).astype(object)
    size = start.shape[1]
    slices = _parts(size, parts)
    books = [start[:, part] for part in slices]
    column = vectors.where(F.col(id_col).isNotNull()).select(vector_col)
    for _ in range(rounds):
        sliced = [Codebook(book) for book in books]
        sums = (column.mapInArrow(lambda batches, sliced=sliced: _sums(batches, sliced, slices, size, scale),
                                  "part long, entry long, place long, limb long, total long")
                .groupBy("part", "entry", "place", "limb").agg(F.sum("total").alias("total"))).collect()
        totals = [np.zeros((len(book), book.shape[1] + 1), object) for book in books]
        for part, entry, place, limb, total in sums:
            totals[part][entry, place] += total << _LIMB * limb
        books = [np.array([total[:-1] // total[-1] if total[-1] else entry for total, entry in zip(sums, book)], object)
                 .reshape(book.shape) for sums, book in zip(totals, books)]
    return books


def encode_vectors(vectors: DataFrame, books: list[np.ndarray], id_col: str, vector_col: str, scale: int) -> DataFrame:
    """Add ``codes`` and ``error`` to the rows that take part (see :func:`compress_vectors`)."""
    kept = vectors.select(*(c for c in vectors.columns if c not in ("codes", "error"))).where(F.col(id_col).isNotNull())
    schema = StructType(kept.schema.fields + StructType.fromDDL("codes array<int>, error long").fields)
    if not books:
        return kept.where("false").withColumns({"codes": F.array().cast("array<int>"), "error": F.lit(0).cast("long")})
    sliced, size, at = [Codebook(book) for book in books], sum(b.shape[1] for b in books), kept.columns.index(vector_col)
    slices = _parts(size, len(books))

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, points in _points(batch.column(at), size, scale):
                index, away = zip(*(book.nearest(points[:, part]) for book, part in zip(sliced, slices)))
                error = [e if e < 1 << 63 else None for e in sum(a.astype(object) for a in away)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.take(pa.array(rows)).columns, pa.array(list(np.stack(index, 1).astype(np.int32)), pa.list_(pa.int32())),
                     pa.array(error, pa.int64())], names=schema.names)

    return kept.mapInArrow(task, schema)


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 8,
                     entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, list[np.ndarray]]:
    """Code every vector by the nearest codebook entry of each of its ``parts``.

    Components become ``floor(scale * x)``.  Codebooks start as the vectors of the
    smallest ids and are moved ``rounds`` times to the mean (rounded down) of what is
    nearest to them; ties go to the lower index, and an entry nearest to nothing stays.

    Returns the rows with the new columns ``codes`` (one index per part) and ``error``
    (squared distance to the coded vector, null if 64 bits cannot hold it), which
    replace columns of the same names, and the codebooks.  Left out are rows without an
    id and vectors that are null, empty, of another dimension than most or hold null or
    non-finite components.  Repeated rows count and return as often as they occur.  A
    dimension that ``parts`` does not divide gives parts that differ by one component.
    """
    books = fit_codebooks(vectors, id_col, vector_col, parts, entries, rounds, scale)
    return encode_vectors(vectors, books, id_col, vector_col, scale), books
