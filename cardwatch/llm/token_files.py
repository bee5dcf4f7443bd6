"""Token ids of a corpus as binary shard files with an index for keyed access.

`write_token_files` sorts documents by key over the cluster. Each task streams its key range into one
file: the raw ids of its documents in key order, then their offsets, then a minimal perfect hash that maps a
document's key to its place, with a stored fingerprint that tells unknown keys apart. Finding one document
costs a lookup and one read, however large the file is. Files go through pyarrow's file systems, so the
folder may be a mounted path or any store that pyarrow reaches.

A null text is empty. Rows with a null key come first in the first file and can only be read in order. Of rows that
share a key, all are written and the first is the one found by key.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.perfect_hash import PerfectHash, mix
from cardwatch.llm.words import encoder

SHARD = "shard int, path string, documents long, ids long"
FINGERPRINT_SEED = 1_000_003
TAIL = 8


def _file_system(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (pafs.LocalFileSystem(), path)


class ShardWriter:
    """Writes one file: documents' ids first, then the arrays that find them, described in a JSON tail."""

    def __init__(self, path: str, dtype: str):
        self.fs, self.path = _file_system(path)
        self.fs.create_dir(self.path.rpartition("/")[0], recursive=True)
        self.out, self.dtype = self.fs.open_output_stream(self.path), np.dtype(dtype)
        self.keys: list[int | None] = []
        self.ends = [0]

    def add(self, key: int | None, ids: bytes) -> None:
        self.out.write(ids)
        self.keys.append(key)
        self.ends.append(self.ends[-1] + len(ids) // self.dtype.itemsize)

    def close(self) -> None:
        known = np.array([k is not None for k in self.keys], bool)
        keys = np.array([k or 0 for k in self.keys], "<i8")
        distinct, first = np.unique(keys[known], return_index=True)
        place = np.flatnonzero(known)[first]
        index = PerfectHash.build(distinct)
        slots = np.zeros(len(distinct), [("document", "<u4"), ("fingerprint", "<u4")])
        at = index.find(distinct)
        slots["document"][at], slots["fingerprint"][at] = place, mix(distinct, FINGERPRINT_SEED) & np.uint64(0xFFFFFFFF)
        parts = {"ends": np.array(self.ends, "<i8"), "keys": keys, "known": known, "levels": index.levels,
                 "words": index.words, "slots": slots}
        about = {"ids": self.dtype.str, "parts": {}}
        for name, part in parts.items():
            about["parts"][name] = [self.out.tell(), len(part), part.dtype.descr if part.dtype.names else part.dtype.str]
            self.out.write(part.tobytes())
        tail = json.dumps(about).encode()
        self.out.write(tail + len(tail).to_bytes(TAIL, "little"))
        self.out.close()


class ShardReader:
    """Reads documents' ids from one file, by key or by place."""

    def __init__(self, path: str):
        fs, where = _file_system(path)
        self.file = fs.open_input_file(where)
        size = self.file.size()
        length = int.from_bytes(self.file.read_at(TAIL, size - TAIL), "little")
        about = json.loads(self.file.read_at(length, size - TAIL - length))
        self.dtype = np.dtype(about["ids"])
        part = {}
        for name, (at, n, kind) in about["parts"].items():
            dtype = np.dtype([tuple(x) for x in kind] if isinstance(kind, list) else kind)
            part[name] = np.frombuffer(self.file.read_at(n * dtype.itemsize, at), dtype)
        self.ends, self.slots = part["ends"], part["slots"]
        self.keys, self.known = part["keys"], part["known"]
        self.index = PerfectHash(part["levels"], part["words"])

    def __len__(self) -> int:
        return len(self.keys)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Each key's document number in this file, -1 if it has none."""
        keys = keys.astype("<i8")
        at = self.index.find(keys)
        found = at >= 0
        held = self.slots[at[found]]
        found[found] = held["fingerprint"] == mix(keys[found], FINGERPRINT_SEED) & np.uint64(0xFFFFFFFF)
        out = np.full(len(keys), -1, np.int64)
        out[found] = self.slots["document"][at[found]]
        return out

    def ids(self, place: int) -> np.ndarray:
        a, b = self.ends[place:place + 2].tolist()
        return np.frombuffer(self.file.read_at((b - a) * self.dtype.itemsize, a * self.dtype.itemsize), self.dtype)

    def get(self, key: int) -> np.ndarray | None:
        """The ids of one document, or None."""
        place = int(self.places(np.array([key]))[0])
        return None if place < 0 else self.ids(place)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id",
                      text: str = "text") -> list[tuple]:
    """Encode whole texts, end each with `end_id`, and write them in ascending key order.

    Returns one row per file in key order: (shard, path, documents, ids). A rerun task writes a new file, and only files of
    tasks that succeeded are listed. An empty table gives no file.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        end = np.array([end_id], words.dtype).tobytes()
        shard, writer = TaskContext.get().partitionId(), None
        for batch in batches:
            for k, t in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if writer is None:
                    path = f"{folder}/{shard:06d}-{uuid.uuid4().hex[:12]}.ids"
                    writer = ShardWriter(path, words.dtype.str)
                writer.add(k, words.encode(t.as_py()) + end)
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "path": [path],
                                              "documents": [len(writer.keys)], "ids": [writer.ends[-1]]})

    rows = (docs.select(F.col(key).cast("long").alias("k"), F.col(text).alias("t"))
            .repartitionByRange("k").sortWithinPartitions("k").mapInArrow(write, SHARD).collect())
    return sorted(tuple(r) for r in rows)


def read_token_files(spark: SparkSession, shards: list[tuple]) -> DataFrame:
    """Every document of the files as (doc_id, start, n_tokens, ids): ids are little-endian unsigned 32-bit
    integers, start counts the ids of all documents before it. Keyed documents are found through the index."""
    schema = "doc_id long, start long, n_tokens long, ids binary"
    if not shards:
        return spark.createDataFrame([], schema)
    starts = np.cumsum([0] + [s[3] for s in shards]).tolist()
    files = spark.createDataFrame([(i, s[1], starts[i]) for i, s in enumerate(shards)], "i int, path string, start long")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = ShardReader(row["path"])
                place = np.arange(len(shard))
                last = np.concatenate([shard.keys[1:] != shard.keys[:-1], [True]])
                single = shard.known & last & np.concatenate([[True], last[:-1]])
                place[single] = shard.places(shard.keys[single])
                for i in range(0, len(place), 500):
                    at = place[i:i + 500]
                    ids = [shard.ids(p).astype("<u4").tobytes() for p in at.tolist()]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(shard.keys[at], pa.int64(), mask=~shard.known[at]),
                        "start": row["start"] + shard.ends[at],
                        "n_tokens": shard.ends[at + 1] - shard.ends[at], "ids": pa.array(ids, pa.binary())})

    return files.repartitionByRange(len(shards), "i").mapInArrow(read, schema)
