"""Approximate nearest neighbours by inner product, with a hierarchical k-means tree.

The tree is fitted on a bounded sample and every vector is filed under one leaf.  A
query walks the tree best bin first: a priority queue holds the nodes not yet opened,
nearest centre first.  How many leaves it visits is calibrated on the sample, as the
fewest that reach the wanted recall.

Largest inner product becomes smallest distance by one more component that brings all
vectors to the same length.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlake.llm.nearest_blocks import search_blocks, usable_vectors
from medlake.llm.text_batches import stored


@dataclass(frozen=True)
class Settings:
    """``sample`` bounds the vectors the tree is fitted on, ``probes`` those that calibrate it."""

    sample: int = 20_000
    branches: int = 8
    leaf: int = 400
    probes: int = 300
    recall: float = 0.97
    seed: int = 5


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1)


class KMeansTree:
    """``centres`` of all nodes with their ``children``; nodes without children are leaves."""

    def __init__(self, sample: np.ndarray, settings: Settings):
        self.longest = np.sqrt((sample * sample).sum(1).max())
        points, rng = self.levelled(sample), np.random.default_rng(settings.seed)
        self.centres, self.children, todo = [points.mean(0)], [[]], [(0, np.arange(len(points)))]
        while todo:
            node, at = todo.pop()
            if len(at) <= settings.leaf:
                continue
            centres = points[rng.choice(at, settings.branches, replace=False)]
            for _ in range(8):
                near = _distances(points[at], centres).argmin(1)
                centres = np.array([points[at[near == c]].mean(0) if (near == c).any() else centres[c] for c in range(len(centres))])
            parts = [at[near == c] for c in range(len(centres))]
            if max(map(len, parts)) == len(at):  # nothing but copies
                continue
            for centre, part in zip(centres, parts):
                if len(part):
                    self.children[node].append(len(self.centres))
                    self.centres.append(centre)
                    self.children.append([])
                    todo.append((self.children[node][-1], part))
        self.centres = np.array(self.centres)

    def levelled(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.maximum(self.longest ** 2 - (vectors * vectors).sum(1), 0)
        return np.column_stack([vectors, np.sqrt(rest)])

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf each vector is filed under."""
        points, node = self.levelled(vectors), np.zeros(len(vectors), np.int64)
        todo = [(0, np.arange(len(points)))]
        while todo:
            parent, at = todo.pop()
            node[at] = parent
            if self.children[parent] and len(at):
                near = _distances(points[at], self.centres[self.children[parent]]).argmin(1)
                todo += [(child, at[near == c]) for c, child in enumerate(self.children[parent])]
        return node

    def best_leaves(self, query: np.ndarray, visits: int) -> list[int]:
        """The first ``visits`` leaves of a best-bin-first walk."""
        away = (-2 * self.centres[:, :-1] @ query + (self.centres ** 2).sum(1)).tolist()
        queue, leaves = [(away[0], 0)], []
        while queue and len(leaves) < visits:
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                leaves.append(node)
            for child in self.children[node]:
                heapq.heappush(queue, (away[child], child))
        return leaves

    def branches(self) -> np.ndarray:
        """The root's child above each node."""
        above = np.zeros(len(self.centres), np.int64)
        for node, children in enumerate(self.children):  # parents come before their children
            above[children] = children if node == 0 else above[node]
        return above

    def calibrate(self, sample: np.ndarray, k: int, settings: Settings) -> int:
        """The fewest leaf visits that find the wanted share of the probes' true neighbours in the sample."""
        leaves, total = self.leaf_of(sample), sum(not c for c in self.children)
        probes = sample[np.random.default_rng(settings.seed).permutation(len(sample))[:settings.probes]]
        near = np.argpartition(-probes @ sample.T, min(k, len(sample) - 1), axis=1)[:, :k]
        turn, turns = np.zeros(len(self.centres), np.int64), []
        for probe, own in zip(probes, near):
            turn[self.best_leaves(probe, total)] = np.arange(1, total + 1)
            turns.append(turn[leaves[own]])
        return int(np.quantile(np.concatenate(turns), settings.recall, method="higher"))


def best_products(queries: np.ndarray, vectors: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Query, place and inner product of at least the ``k`` best allowed vectors of each query.

    A matrix product preselects all that rounding could place among the best.  The
    products returned are summed component by component, so equal vectors score alike.
    """
    scores = np.where(allowed, queries @ vectors.T, -np.inf)
    worst = np.partition(scores, max(scores.shape[1] - k, 0), axis=1)[:, max(scores.shape[1] - k, 0)]
    slack = 1e-12 * queries.shape[1] * np.sqrt((queries ** 2).sum(1) * (vectors ** 2).sum(1).max())
    query, place = np.nonzero((scores >= (worst - slack)[:, None]) & allowed)
    total = np.zeros(len(query))
    for q, v in zip(queries.T, vectors.T):
        total += q[query] * v[place]
    return query, place, total


def search_kmeans_tree(vectors: DataFrame, is_query, k: int, id_col: str = "vec_id", vector_col: str = "embedding",
                       settings: Settings = Settings()) -> DataFrame:
    """The ``k`` nearest vectors found for every row where the condition ``is_query`` holds.

    Nearest has the largest inner product, ties go to the smaller id, and a query is
    not its own neighbour.  Vectors that are null, zero, of an unusual dimension or
    hold null or non-finite components take no part; a repeated row counts once.
    Returns ``query_id``, ``rank`` (from 1), ``id_col`` and ``score``.
    """
    rows = stored(usable_vectors(vectors, id_col, vector_col, zero=False).distinct(), "usable-vectors")
    share = min(1.0, settings.sample / max(1, rows.count()))
    drawn = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) <= share * (1 << 30)).limit(2 * settings.sample).toPandas()
    sample = np.stack(drawn["vector"]) if len(drawn) else np.zeros((1, 1))
    tree = KMeansTree(sample, settings)
    visits, branch = tree.calibrate(sample, max(1, round(k * share)), settings), tree.branches()
    shared = rows.sparkSession.sparkContext.broadcast((tree, branch))

    def file(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree, branch = shared.value
        for batch in batches:
            if len(batch):
                leaf = tree.leaf_of(np.stack(batch["vector"]))
                yield batch.assign(cell=branch[leaf], leaf=leaf)

    def walk(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """One row for each branch of the tree that a query visits, with the leaves there."""
        tree, branch = shared.value
        for batch in batches:
            leaves = [np.array(tree.best_leaves(query, visits)) for query in batch["vector"]]
            visited = [(at, cell, own[branch[own] == cell]) for at, own in enumerate(leaves) for cell in np.unique(branch[own])]
            if visited:
                at, cells, own = zip(*visited)
                yield batch.iloc[list(at)].assign(cell=cells, leaves=own)

    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> tuple:
        ids, found, leaf, out = rows["id"].to_numpy(), np.stack(rows["vector"]), rows["leaf"].to_numpy(), []
        for at in range(0, len(queries), 256):
            some = queries.iloc[at:at + 256]
            wanted = np.zeros((len(some), len(branch)), bool)
            for row, leaves in zip(wanted, some["leaves"]):
                row[leaves] = True
            query, place, score = best_products(np.stack(some["vector"]), found,
                                                wanted[:, leaf] & (some["id"].to_numpy()[:, None] != ids), k)
            order = np.lexsort((ids[place], -score, query))
            query, place, score = query[order], place[order], score[order]
            best = np.arange(len(query)) - np.searchsorted(query, query) < k
            out.append((query[best] + at, ids[place[best]], score[best]))
        return tuple(np.concatenate(x) for x in zip(*out))

    filed = stored(rows.mapInPandas(file, "id long, vector array<double>, cell long, leaf long"), "filed-vectors")
    asked = vectors.where(is_query).select(F.col(id_col).alias("id")).distinct()
    queries = stored(rows.join(asked, "id", "left_semi").mapInPandas(
        walk, "id long, vector array<double>, cell long, leaves array<long>"), "query-leaves")
    return search_blocks(filed, queries, k, search, "double").withColumnRenamed("id", id_col)
