"""Exact top-k inner products with two cover trees searched together.

Queries and vectors are both indexed: a node has a centre and a covering radius, and
its children cover it with smaller ones.  For two nodes the centres and radii bound
every inner product between them, so the pair is pruned once that bound is below the
worst k-th score in the query node.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlake.llm.nearest_blocks import search_blocks, usable_vectors
from medlake.llm.text_batches import stored

#: Points of a leaf, and children of a node at most.
LEAF = 256
CHILDREN = 8
_EXACT, _LARGEST = float(1 << 53), float(1 << 63)
NONE = np.iinfo(np.int64).min


class CoverTree:
    """Nodes over ``points``: centre, its length, covering radius, members and children."""

    def __init__(self, points: np.ndarray):
        self.points, self.nodes = points, []
        self._add(np.arange(len(points)), points[0])

    def _add(self, members: np.ndarray, centre: np.ndarray) -> int:
        away = np.sqrt(((self.points[members] - centre) ** 2).sum(1))
        number, radius, children = len(self.nodes), away.max(), []
        self.nodes.append(None)
        if len(members) > LEAF and radius > 0:
            # separated centres: each next one is the point farthest from those before,
            # until half the radius covers all
            owner, near = np.zeros(len(members), int), away
            while near.max() > radius / 2 and len(children) < CHILDREN - 1:
                far = int(near.argmax())
                children.append(far)
                to = np.sqrt(((self.points[members] - self.points[members[far]]) ** 2).sum(1))
                owner, near = np.where(to < near, len(children), owner), np.minimum(to, near)
            centres = [centre, *(self.points[members[c]] for c in children)]
            children = [self._add(members[owner == c], x) for c, x in enumerate(centres) if (owner == c).any()]
        self.nodes[number] = (centre, float(np.sqrt((centre ** 2).sum())), float(radius), members, children)
        return number


class Best:
    """The best ``k`` scores and ids of every query so far."""

    def __init__(self, queries: int, k: int):
        self.scores, self.ids = np.full((queries, k), NONE), np.full((queries, k), np.iinfo(np.int64).max)

    def add(self, at: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        k = self.scores.shape[1]
        scores = np.hstack([self.scores[at], scores])
        ids = np.hstack([self.ids[at], np.broadcast_to(ids, (len(at), len(ids)))])
        order = np.lexsort((ids, ~scores), axis=1)[:, :k]
        self.scores[at], self.ids[at] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact inner products of vectors of whole numbers, as 64-bit integers.

    Doubles are exact while no product is long; whole numbers are exact as long as the
    result fits, as overflows on the way cancel out.
    """
    longest = np.sqrt((queries ** 2).sum(1).max() * (points ** 2).sum(1).max())
    if longest < _EXACT:
        return (queries @ points.T).astype(np.int64)
    if longest >= _LARGEST:
        raise OverflowError("an inner product may not fit into 64 bits")
    return queries.astype(np.int64) @ points.astype(np.int64).T


def dual_tree_search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, points: np.ndarray, k: int) -> tuple:
    """Place of the query, id and score of each query's ``k`` largest inner products."""
    left, right, best = CoverTree(queries), CoverTree(points), Best(len(queries), k)

    def bound(a: int, b: int) -> float:
        (x, nx, rx, *_), (y, ny, ry, *_) = left.nodes[a], right.nodes[b]
        return (float(x @ y) + nx * ry + ny * rx + rx * ry) * (1 + 1e-12) + 1e-6 * (1 + nx * ny * 1e-6)

    todo = [(bound(0, 0), 0, 0)]
    while todo:
        most, a, b = todo.pop()
        members, below_a = left.nodes[a][3:]
        others, below_b = right.nodes[b][3:]
        if most < best.scores[members, -1].min():
            continue
        if not below_a and not below_b:
            scores = products(queries[members], points[others])
            scores[query_ids[members, None] == ids[others]] = NONE
            best.add(members, scores, ids[others])
            continue
        pairs = [(bound(x, y), x, y) for x in below_a or [a] for y in below_b or [b]]
        todo += sorted(pairs)  # the most promising pair is taken first
    at, place = np.nonzero(best.scores > NONE)
    return at, best.ids[at, place], best.scores[at, place]


def search_cover_trees(vectors: DataFrame, is_query, k: int, scale: int = 1024, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` highest integer inner products for every row where ``is_query`` holds.

    Components become ``floor(scale * x)``.  Ties go to the smaller id and a query is
    not its own neighbour.  Vectors that are null, of an unusual dimension or hold
    null or non-finite components take no part; a repeated row counts once.  Vectors so
    long that a product might not fit into 64 bits raise an error.
    Returns ``query_id``, ``rank`` (from 1), ``id_col`` and ``score`` (long).
    """
    rows = usable_vectors(vectors, id_col, vector_col).distinct().select(
        "id", F.transform("vector", lambda x: F.floor(x * scale).cast("double")).alias("vector"), F.lit(0).cast("long").alias("cell"))
    rows = stored(rows, "whole-vectors")

    def search(queries: pd.DataFrame, points: pd.DataFrame) -> tuple:
        return dual_tree_search(queries["id"].to_numpy(), np.stack(queries["vector"]), points["id"].to_numpy(),
                                np.stack(points["vector"]), k)

    asked = vectors.where(is_query).select(F.col(id_col).alias("id")).distinct()
    queries = stored(rows.join(asked, "id", "left_semi"), "whole-queries")
    return search_blocks(rows, queries, k, search, "long").withColumnRenamed("id", id_col)
