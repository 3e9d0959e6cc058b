"""Token files for training: length-delimited binary records with a separate offset index.

A shard is a row of frames::

    length (8 bytes) | masked CRC-32 of the length | payload | masked CRC-32 of the payload

The payload is one flag byte (bytes per token id, plus 128 if the example has no
id), the example's id (8 bytes) and its token ids.  All numbers are little-endian.
The index beside a shard holds each frame's offset (8 bytes), for reads in any order.

Tasks write shards under names of their own; a shard exists for readers once the
table of shards that ``write_token_records`` returns lists it, so files of failed or
repeated task attempts are never read.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medlake.llm.text_batches import blocks_of_rows, stored
from medlake.llm.word_cache import word_encoder

_HEAD = struct.Struct("<QI")
_PAYLOAD = struct.Struct("<Bq")
_NO_ID = 128
_IDS_AT_ONCE = 4_000_000


def masked_crc(data: bytes) -> int:
    """CRC-32, rotated and shifted so that a checksum of checksums stays sound."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(key: int | None, ids: np.ndarray) -> bytes:
    """One record."""
    width = 2 if not len(ids) or int(ids.max()) < 1 << 16 else 4
    payload = _PAYLOAD.pack(width | (_NO_ID if key is None else 0), key or 0) + ids.astype(f"<u{width}").tobytes()
    length = struct.pack("<Q", len(payload))
    return length + struct.pack("<I", masked_crc(length)) + payload + struct.pack("<I", masked_crc(payload))


def read_frame(file) -> tuple[int | None, np.ndarray] | None:
    """The record at the file's position, or None at its end; damage raises an error."""
    head = file.read(_HEAD.size)
    if not head:
        return None
    if len(head) < _HEAD.size or masked_crc(head[:8]) != _HEAD.unpack(head)[1]:
        raise ValueError("damaged record length")
    size = _HEAD.unpack(head)[0]
    body = file.read(size + 4)
    payload = body[:size]
    if len(body) < size + 4 or struct.pack("<I", masked_crc(payload)) != body[size:]:
        raise ValueError("damaged record")
    flags, key = _PAYLOAD.unpack_from(payload)
    ids = np.frombuffer(payload, f"<u{flags & ~_NO_ID}", offset=_PAYLOAD.size)
    return (None if flags & _NO_ID else key), ids


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The store that holds a path, which may be a plain path or any URI that Arrow knows."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = path[len("file:"):]
    return fs.FileSystem.from_uri(path)


def write_token_records(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode texts, append ``end_id`` and write them in ascending ``id_col`` order.

    ``folder`` must be one that all executors share.  Null texts are empty, null ids
    come first and equal ids are ordered by text; an empty table has no shards.
    Returns one row per shard: ``shard`` (their order), ``path``, ``records``,
    ``tokens`` and ``first_token`` (tokens in all shards before it).
    """
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = word_encoder(tokenizer_path), TaskContext.get().partitionId()
        store, base = open_folder(folder)
        path, file, offsets, tokens, at = f"{base}/{shard:06d}-{uuid.uuid4().hex}", None, [], 0, 0
        for rows, texts in blocks_of_rows(batches):
            if file is None:
                store.create_dir(base, recursive=True)
                file = store.open_output_stream(f"{path}.records")
            for key, ids in zip(rows.column(0).to_pylist(), encoder.encode(texts)):
                record = frame(key, np.append(ids, np.uint32(end_id)))
                file.write(record)
                offsets.append(at)
                at += len(record)
                tokens += len(ids) + 1
        if file is not None:
            file.close()
            with store.open_output_stream(f"{path}.index") as index:
                index.write(np.array(offsets, "<u8").tobytes())
            yield pa.record_batch({"shard": [shard], "path": [path], "records": [len(offsets)], "tokens": [tokens]})

    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id", "text"))
    shards = stored(ordered.mapInArrow(task, "shard long, path string, records long, tokens long"), "token-shards")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("first_token", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_records(shards: DataFrame, folder: str, shuffle_seed: int | None = None) -> DataFrame:
    """Read shards back and verify every checksum.

    Returns ``id``, ``start`` (tokens of all records before it) and ``ids``
    (little-endian unsigned 32-bit).  With ``shuffle_seed`` each shard is read in a
    random order through its index, and ``start`` is null.
    """
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_folder(folder)
        for batch in batches:
            for shard in batch.to_pylist():
                for rows in _in_groups(_records(store, shard, shuffle_seed)):
                    keys, starts, ids = zip(*rows)
                    yield pa.record_batch({"id": pa.array(keys, pa.int64()), "start": pa.array(starts, pa.int64()),
                                           "ids": pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary())})

    spread = shards.select("shard", "path", "first_token").repartition(
        int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return spread.mapInArrow(task, "id long, start long, ids binary")


def _records(store: fs.FileSystem, shard: dict, seed: int | None) -> Iterator[tuple]:
    if seed is None:
        start = shard["first_token"]
        with store.open_input_stream(f"{shard['path']}.records", buffer_size=1 << 20) as file:
            while (record := read_frame(file)) is not None:
                yield record[0], start, record[1]
                start += len(record[1])
        return
    with store.open_input_stream(f"{shard['path']}.index") as file:
        offsets = np.frombuffer(file.read(), "<u8")
    with store.open_input_file(f"{shard['path']}.records") as file:
        for offset in np.random.default_rng([seed, shard["shard"]]).permutation(offsets):
            file.seek(int(offset))
            key, ids = read_frame(file)
            yield key, None, ids


def _in_groups(records: Iterable[tuple]) -> Iterator[list[tuple]]:
    group, size = [], 0
    for record in records:
        group.append(record)
        size += len(record[2])
        if size >= _IDS_AT_ONCE:
            yield group
            group, size = [], 0
    if group:
        yield group
