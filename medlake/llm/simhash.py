"""Near-duplicates by SimHash, found with a self-join of binary tries.

Distinct 64-bit fingerprints are cut into blocks.  Two fingerprints with at most
``max_bits`` differing bits agree on at least ``blocks - max_bits`` whole blocks, so
both lie under one key made of those blocks.  The fingerprints of a key, in order,
are the leaves of a binary trie: pairs of its nodes are followed down together, the
bits in which they differ are added up, and a pair is dropped once it has more than
``max_bits``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlake.llm.components import component_roots
from medlake.llm.text_batches import blocks_of_rows, release_worker_cache, stored

#: Fingerprints of one key that meet in one group; larger keys are dealt out in parts, and parts meet in pairs.
PART = 2048
#: Node pairs followed at once.
_PAIRS_AT_ONCE = 500_000


def fingerprint(text: str, shingle_words: int = 4) -> int:
    """64-bit SimHash of a text's word shingles, repeats included (no words: zero).

    ASCII letters are lower-cased and words end at ASCII white space; a text with
    fewer words than a shingle is one shingle.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    spans = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), 42) for s in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 100_000):
        part = hashes[at:at + 100_000]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """``id_col`` and ``fingerprint`` (signed long with the same 64 bits) of every row."""
    kind = docs.schema[id_col].dataType.simpleString()

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_worker_cache()
        for rows, texts in blocks_of_rows(batches):
            prints = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
            yield pa.record_batch({"id": rows.column(0), "fingerprint": pa.array(prints.view(np.int64))})

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(task, f"id {kind}, fingerprint long").withColumnRenamed("id", id_col))


def trie_links(groups: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint, the smallest position it is linked to within its group.

    ``groups`` and the unsigned ``prints`` are sorted together.
    """
    n = len(prints)
    root = np.arange(n)
    if n < 2:
        return root
    begins = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
    ends = np.append(begins[1:], n)
    bits = [np.append(0, np.cumsum((prints >> np.uint64(63 - d)) & np.uint64(1), dtype=np.int64)) for d in range(64)]
    keep = ends - begins > 1
    zero = np.zeros(keep.sum(), np.int64)
    todo = [(0, begins[keep], ends[keep], begins[keep], ends[keep], zero)]
    while todo:
        depth, alo, ahi, blo, bhi, err = todo.pop()
        if len(alo) > _PAIRS_AT_ONCE:
            half = len(alo) // 2
            todo += [(depth, *(x[:half] for x in (alo, ahi, blo, bhi, err))),
                     (depth, *(x[half:] for x in (alo, ahi, blo, bhi, err)))]
            continue
        single = (ahi - alo == 1) & (bhi - blo == 1)
        if single.any():
            a, b = alo[single], blo[single]
            near = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
            _join(root, a[near], b[near])
            alo, ahi, blo, bhi, err = (x[~single] for x in (alo, ahi, blo, bhi, err))
        if not len(alo) or depth == 64:
            if len(alo):
                _join(root, alo, blo)
            continue
        amid, bmid = ahi - (bits[depth][ahi] - bits[depth][alo]), bhi - (bits[depth][bhi] - bits[depth][blo])
        same = (alo == blo) & (ahi == bhi)
        below = [(alo, amid, blo, bmid, err), (amid, ahi, bmid, bhi, err), (alo, amid, bmid, bhi, err + 1),
                 (*(x[~same] for x in (amid, ahi, blo, bmid, err + 1)),)]
        nodes = [np.concatenate(x) for x in zip(*below)]
        alo, ahi, blo, bhi, err = nodes
        live = (ahi > alo) & (bhi > blo) & (err <= max_bits) & ~((alo == blo) & (ahi - alo == 1) & (bhi - blo == 1))
        todo.append((depth + 1, *(x[live] for x in nodes)))
    return _settle(root)


def _settle(root: np.ndarray) -> np.ndarray:
    while (root[root] != root).any():
        root[:] = root[root]
    return root


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Put linked positions under one smallest position."""
    while len(a):
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        _settle(root)


def block_keys(max_bits: int, count: int) -> list[list[tuple[int, int]]]:
    """Bit ranges ``(shift, width)`` of every key.

    More fingerprints get more blocks, so that keys grow longer and their groups
    stay small; every choice finds all links.
    """
    blocks = max_bits + 1
    while blocks < max_bits + 4 and count >> (64 * (blocks - max_bits) // blocks) > 1000:
        blocks += 1
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    ranges = [(lo, hi - lo) for lo, hi in zip(cuts, cuts[1:])]
    return [list(c) for c in combinations(ranges, blocks - max_bits)]


def near_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints up to ``max_bits`` apart.

    ``prints`` has distinct longs in ``fingerprint``.  Not every close pair is
    returned, but the links join the same fingerprints as all pairs would.
    """
    keys = [F.struct(F.lit(k).alias("which"), sum(
        (F.shiftrightunsigned("fingerprint", lo).bitwiseAND((1 << width) - 1) * F.lit(1 << sum(w for _, w in key[:i]))
         for i, (lo, width) in enumerate(key)), F.lit(0).cast("long")).alias("bits"))
        for k, key in enumerate(block_keys(max_bits, prints.count()))]
    keyed = prints.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    parts = keyed.groupBy("key").count().where("count > 1").select(
        "key", F.ceil(F.col("count") / PART).cast("int").alias("parts"))
    dealt = keyed.join(parts, "key").withColumn(
        "part", F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int"))
    grouped = dealt.select("fingerprint", "key", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
                           ).select("fingerprint", F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("meet"))

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meet, values = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            meet = np.append(meet, batch.column(0).to_numpy())
            values = np.append(values, batch.column(1).to_numpy().view(np.uint64))
            whole = int(np.searchsorted(meet, meet[-1])) if len(meet) else 0
            if whole:
                yield _links(meet[:whole], values[:whole])
                meet, values = meet[whole:], values[whole:]
        if len(meet):
            yield _links(meet, values)

    def _links(meet: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort((values, meet))
        values = values[order]
        root = trie_links(meet[order], values, max_bits)
        far = np.flatnonzero(root != np.arange(len(root)))
        return pa.record_batch({"a": pa.array(values[far].view(np.int64)), "b": pa.array(values[root[far]].view(np.int64))})

    return grouped.repartition("meet").sortWithinPartitions("meet").select("meet", "fingerprint").mapInArrow(task, "a long, b long")


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Every row's fingerprint and near-duplicate class.

    Rows are linked if their fingerprints differ in at most ``max_bits`` bits; a
    class holds all rows reachable over links, and ``component_id`` is its smallest
    ``id_col``.  Texts without words (null ones too) have fingerprint zero and are
    linked like any other.  A class whose ids are all null has a null
    ``component_id``; other columns are left out.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(id_col).alias("least_id")), "distinct-fingerprints")
    roots = component_roots(near_links(distinct.select("fingerprint"), max_bits))
    placed = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root"))
    classes = placed.join(placed.groupBy("root").agg(F.min("least_id").alias("component_id")), "root").select(
        "fingerprint", "component_id")
    return prints.join(stored(classes, "classes"), "fingerprint").select(id_col, "fingerprint", "component_id")
