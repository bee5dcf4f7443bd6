"""Near-duplicate documents by SimHash, found through deletion variants of fingerprint segments.

A 64-bit fingerprint is cut into so few segments that two fingerprints within the allowed distance differ by
at most one bit in one of them. Each segment is indexed once per bit, with that bit deleted, so such a
pair shares an index key. Pairs with a common key are verified on the whole fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.graph import connected_components

BITS = 64
SEED = 42
#: Fingerprints under one index key that are compared in one task; larger groups are compared block by block.
BLOCK = 4096


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's word shingles: ASCII letters in lower case, words cut at ASCII white space."""
    words = (text or "").encode(errors="replace").lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle + 1)
    size = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(size + 1) - 1
    starts, digest = (ends - size).tolist(), xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[:n], ends[-n:].tolist(), strict=True)], "<u8")
    ones = np.zeros(BITS, np.int64)
    for i in range(0, n, 8192):
        part = np.unpackbits(hashes[i:i + 8192].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += part.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fingerprint) of every whole text; the fingerprint is a signed 64-bit integer."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in b.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(prints)], names=["doc_id", "fingerprint"])

    return docs.select(F.col(key).cast("long"), F.col(text)).mapInArrow(run, "doc_id long, fingerprint long")


def _segments(distance: int) -> list[tuple[int, int]]:
    """(first bit, bits) of the fewest segments of which one differs by at most one bit: half as many as the distance, and one."""
    n = distance // 2 + 1
    edges = [round(i * BITS / n) for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:], strict=False)]


def deletion_keys(fingerprint: Column, distance: int) -> Column:
    """One index key for each bit of the fingerprint: its segment without that bit, hashed with the bit's place."""
    keys = []
    for first, size in _segments(distance):
        for bit in range(first, first + size):
            mask = ((1 << size) - 1 << first) & ~(1 << bit)
            keys.append(F.struct(F.lit(bit).alias("bit"), fingerprint.bitwiseAND(
                F.lit(mask - 2**64 if mask >= 2**63 else mask).cast("long")).alias("rest")))
    return F.array(*keys)


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same nodes as the links a-b, one for each node but the smallest of its group."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[x], label[y])
        new = label.copy()
        for end in (x, y):
            np.minimum.at(new, label[end], low)
            np.minimum.at(new, end, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def _links(distance: int):
    """Links among rows (group, side, fingerprint, id) sorted by group. Rows of one side, if not -1, meet only those of the other."""
    def within(group, side, prints, ids):
        found = []
        for step in range(1, len(group)):
            same = np.flatnonzero(group[step:] == group[:-step])
            if not len(same):
                break
            other = same + step
            near = np.bitwise_count(prints[same] ^ prints[other]) <= distance
            near &= (side[same] < 0) | (side[same] != side[other])
            if near.any():
                found.append((ids[same[near]], ids[other[near]]))
                if sum(len(x) for x, _ in found) > 1_000_000:
                    found = [_forest(*(np.concatenate(x) for x in zip(*found, strict=True)))]
        return _forest(*(np.concatenate(x) for x in zip(*found, strict=True))) if found else (ids[:0], ids[:0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            new[2] = new[2].view(np.uint64)
            rows = new if rest is None else [np.concatenate(x) for x in zip(rest, new, strict=True)]
            cut = int(np.searchsorted(rows[0], rows[0][-1])) if len(rows[0]) else 0
            rest = [c[cut:] for c in rows]
            if cut:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in within(*(c[:cut] for c in rows))], names=["a", "b"])
        if rest is not None:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in within(*rest)], names=["a", "b"])
    return run


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between ids of distinct fingerprints, enough to connect all that lie within `distance`.

    prints: (id, fingerprint), both distinct. A key shared by very many fingerprints is dealt out as
    pairs of blocks, so no task holds the whole group, and only links that connect something new leave a task.
    """
    # Each row makes one key for every bit, so a table that looks small is dealt to all tasks first. Keys are then moved once, for
    # counting and joining; most are rare, and counting them before that would only fill memory.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = prints.repartition(tasks, "id").select("id", "fingerprint", F.explode(deletion_keys(F.col("fingerprint"), distance)).alias("k"))
    keyed = keyed.select("id", "fingerprint", F.xxhash64("k.bit", "k.rest").alias("key")).repartition("key")
    crowded = (keyed.groupBy("key").count().where(F.col("count") > BLOCK)
               .select("key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.xxhash64("key", F.least(other, block), F.greatest(other, block)).alias("group"),
        F.when(other == block, -1).otherwise((block > other).cast("int")).alias("side")))
    alone = F.array(F.struct(F.col("key").alias("group"), F.lit(-1).alias("side")))
    dealt = keyed.join(crowded, "key", "left").select(
        "id", "fingerprint", F.explode(F.when(F.col("blocks").isNull(), alone).otherwise(meets)).alias("m"))
    return (dealt.select("m.group", "m.side", "fingerprint", "id").repartition("group").sortWithinPartitions("group")
            .mapInArrow(_links(distance), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document; component_id is the smallest id reachable through
    fingerprints that differ in at most `distance` bits.

    Texts without words have fingerprint zero and are linked like any other. Null ids get a component
    like other rows but never name one, unless all of a component's ids are null. An empty table gives no rows.
    """
    prints = fingerprints(docs, shingle, key, text).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    parts = connected_components(links(distinct.select(F.col("fingerprint").alias("id"), "fingerprint"), distance))
    first = (distinct.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
             .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")))
    smallest = first.groupBy("component").agg(F.min("first").alias("component_id"))
    of = first.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(of, "fingerprint").select("doc_id", "fingerprint", "component_id")
