"""Product quantisation of vectors: each part of a vector is replaced by the number of the nearest entry of a codebook.

Codebooks are learned by Lloyd's rounds over cover trees. Every block of rows gets one tree per part, built once and written
to the shared folder. A round assigns whole subtrees and adds up their points by differences of cumulative sums; tasks send
one row per entry and component. All arithmetic is on integers, so results do not depend on how rows are dealt out.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.llm import cover_tree
from cardwatch.llm.tables import saved


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is neither null nor holds a null or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(F.coalesce(finite, F.lit(False)))


def _blocks(parts: int, width: int):
    """Each batch of rows as one row: the kept columns, and per part the points in tree order with their tree."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, parts, width)
            trees = []
            for part in range(parts):
                mine = np.ascontiguousarray(points[:, part])
                tree = cover_tree.build(mine)
                trees.append((tree, mine[tree.order].astype(np.int32)))
            kept = pa.RecordBatch.from_arrays(batch.columns[1:], names=batch.schema.names[1:])
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, kept.schema) as out:
                out.write_batch(kept)
            yield pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], pa.binary()),
                                              pa.array([pickle.dumps(trees, 5)], pa.binary())], ["kept", "trees"])
    return run


def _sums(books: np.ndarray):
    """Per part, entry and component: the sum over the assigned points, and their number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for trees in batch.column(0):
                for part, (tree, ordered) in enumerate(pickle.loads(trees.as_py())):
                    ordered = ordered.astype(np.int64)
                    begin, end, entry = cover_tree.assign(tree, ordered, books[part])
                    up_to = np.concatenate([np.zeros((1, ordered.shape[1]), np.int64), np.cumsum(ordered, axis=0)])
                    np.add.at(sums[part], entry, up_to[end] - up_to[begin])
                    np.add.at(counts[part], entry, end - begin)
        part, entry, at = (i.ravel() for i in np.indices(books.shape))
        columns = [part, entry, at, sums.ravel(), np.repeat(counts.ravel(), books.shape[2])]
        used = columns[-1] > 0
        yield pa.RecordBatch.from_arrays([pa.array(c[used], pa.int64()) for c in columns], ["part", "entry", "at", "total", "n"])
    return run


def _codes(books: np.ndarray, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for kept, trees in zip(batch.column(0), batch.column(1), strict=True):
                rows = next(iter(pa.ipc.open_stream(kept.as_buffer())))
                codes = np.empty((rows.num_rows, len(books)), np.uint8 if books.shape[1] <= 256 else np.uint16)
                error = np.zeros(rows.num_rows, np.int64)
                for part, (tree, ordered) in enumerate(pickle.loads(trees.as_py())):
                    begin, end, entry = cover_tree.assign(tree, ordered.astype(np.int64), books[part])
                    by_place = np.argsort(begin)
                    mine = np.repeat(entry[by_place], (end - begin)[by_place])
                    codes[tree.order, part] = mine
                    error[tree.order] += ((ordered - books[part][mine]) ** 2).sum(axis=1)
                coded = pa.array([c.tobytes() for c in codes], pa.binary())
                yield pa.RecordBatch.from_arrays([*rows.columns, coded, pa.array(error)], names=names)
    return run


def encode(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256, key: str = "vec_id",
           vector: str = "embedding", keep: Sequence[str] = ("vec_id",)) -> tuple[DataFrame, np.ndarray]:
    """The columns `keep` of every usable vector with its `code` (one byte per part, two with over 256 entries) and `error`,
    the squared distance to what the code stands for; and the codebooks, an array (part, entry, component).

    Components become integers, floor(scale * x). Codebooks start as the vectors with the smallest keys (equal keys: smaller
    vectors first) and have fewer entries if there are fewer vectors. An entry that no part is nearest to stays as it is.
    Ties go to the lower entry, and repeated rows are coded one by one. Vectors that are null, hold null or non-finite
    components, or differ in length from the one with the smallest key are left out. Lengths must be a multiple of `parts`,
    and scaled components below 2**24. Without any vector the result is empty.
    """
    rows = usable(vectors, vector)
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = rows.select(whole.alias("_whole"), *(F.col(f"`{c}`") for c in keep), F.col(f"`{key}`").alias("_key"))
    first = rows.orderBy(F.asc_nulls_first("_key"), "_whole").select("_whole").limit(entries).collect()
    fields = [rows.schema[c] for c in keep]
    schema = T.StructType([*fields, T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])
    if not first:
        return rows.sparkSession.createDataFrame([], schema), np.zeros((parts, 0, 0), np.int64)
    length = len(first[0][0])
    if not length or length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    books = np.array([r[0] for r in first if len(r[0]) == length], np.int64).reshape(-1, parts, length // parts).transpose(1, 0, 2)
    rows = rows.where(F.size("_whole") == length).select("_whole", *(F.col(f"`{c}`") for c in keep))
    blocks = saved(rows.mapInArrow(_blocks(parts, length // parts), "kept binary, trees binary"), "vector-trees")
    for _ in range(rounds):
        books = books.copy()
        # At most one row per component of the codebooks.
        for r in (blocks.select("trees").mapInArrow(_sums(books), "part long, entry long, at long, total long, n long")
                  .groupBy("part", "entry", "at").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect()):
            books[r.part, r.entry, r.at] = r.total // r.n
    return blocks.mapInArrow(_codes(books, schema.names), schema), books
