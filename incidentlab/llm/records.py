"""Token ids as length-delimited binary records with checksums and a separate offset index.

A record is: length of the payload (8 bytes), masked checksum of those 8 bytes (4), payload,
masked checksum of the payload (4), all little-endian. The payload is the document id (8 bytes)
and then the token ids, 2 bytes each where the vocabulary fits and 4 bytes otherwise; a folder
has one width. The index holds each record's file, offset and length, for reads in any order.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from incidentlab.llm.tokens import slices, transducer

INDEX = "doc_id bigint, file string, part int, place long, offset bigint, length bigint, n_tokens bigint"
NO_ID = -(2**63)


def masked(data: bytes) -> int:
    """A checksum that stays useful when records are stored inside checksummed records."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join([length, struct.pack("<I", masked(length)), payload, struct.pack("<I", masked(payload))])


def unframe(stream) -> Iterator[bytes]:
    """Payloads of a stream of records; a broken record raises ValueError."""
    while head := stream.read(12):
        if len(head) < 12 or masked(head[:8]) != struct.unpack("<I", head[8:])[0]:
            raise ValueError("a record's length is damaged")
        size = struct.unpack("<Q", head[:8])[0]
        body = stream.read(size + 4)
        if len(body) < size + 4 or masked(body[:size]) != struct.unpack("<I", body[size:])[0]:
            raise ValueError("a record's payload is damaged")
        yield body[:size]


def write_records(docs: DataFrame, folder: str, vocabulary: str, end_id: int = 1, order_by: str = "doc_id") -> DataFrame:
    """Encode every whole text, append `end_id`, and write records in ascending order of doc_id or another column.

    Files go to `folder`, one or none for each range of that order, under a name that a retried task never
    takes again; only the index says which files count. A null text gives just the end id, a null
    comes first in the order, equal values stand side by side by doc_id. Returns the index as it was written.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine, store, place = transducer(vocabulary), None, 0
        width = "<u2" if machine.tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else "<u4"
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}-{width[1:]}.rec"
        offset = 0
        for rows in slices(batches):
            if store is None:
                system, path = fs.FileSystem.from_uri(folder)
                store = system.open_output_stream(f"{path}/{name}")
            ids, first = machine.ids(rows.column("text"))
            ids, doc_ids, offsets, lengths = ids.astype(width), rows.column("doc_id").to_pylist(), [], []
            end = np.array([end_id], width).tobytes()
            for doc_id, a, b in zip(doc_ids, first[:-1], first[1:]):
                record = frame(struct.pack("<q", NO_ID if doc_id is None else doc_id) + ids[a:b].tobytes() + end)
                store.write(record)
                offsets.append(offset)
                lengths.append(len(record))
                offset += len(record)
            n = len(doc_ids)
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id"), "file": pa.array([name] * n), "part": pa.array([part] * n, pa.int32()),
                "place": pa.array(np.arange(place, place + n), pa.int64()), "offset": pa.array(offsets, pa.int64()),
                "length": pa.array(lengths, pa.int64()), "n_tokens": pa.array(np.diff(first) + 1, pa.int64()),
            })
            place += n
        if store is not None:
            store.close()

    _make_folder(folder)
    ordered = docs.select("doc_id", "text", F.col(order_by).alias("_order")).repartitionByRange("_order").sortWithinPartitions("_order", "doc_id")
    ordered.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return docs.sparkSession.read.parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the files that an index names, check each record, and say where each document starts.

    `start` is the number of ids of all documents before it, `ids_crc32` the checksum of its ids as
    unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, part in zip(batch.column("file").to_pylist(), batch.column("part").to_pylist()):
                rows, start = [], 0
                width = f"<{name.rpartition('-')[2][:2]}"
                with system.open_input_stream(f"{path}/{name}", buffer_size=1 << 20) as stream:
                    for payload in unframe(stream):
                        doc_id, ids = struct.unpack("<q", payload[:8])[0], np.frombuffer(payload, width, offset=8)
                        rows.append((None if doc_id == NO_ID else doc_id, part, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                        start += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], ["doc_id", "part", "start", "n_tokens", "ids_crc32"])

    parts = index.groupBy("file", "part").agg(F.sum("n_tokens").alias("tokens"))
    before = parts.select("part", F.coalesce(F.sum("tokens").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    files = parts.select("file", "part").repartition(parts.sparkSession.sparkContext.defaultParallelism * 4, "file")
    found = files.mapInArrow(read, "doc_id bigint, part bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
    return found.join(before, "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def _make_folder(folder: str) -> None:
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
