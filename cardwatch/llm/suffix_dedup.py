"""Removal of long byte strings that occur more than once in a corpus, by sorting suffixes.

Whether a suffix begins with a repeated string shows in sorted order: an equal suffix stands next to it. Sorting every
suffix of a large corpus would move hundreds of bytes for each byte of text, so the work is done twice, coarse and fine:

1. The suffixes of a document are grouped into stretches that share their smallest token within the string
   length, a token being the hash of a few bytes. Equal strings share that token, so only stretches whose token occurs
   again can hold repeats. A stretch that occurs again as a whole is repeated throughout.
2. Only where stretches with the same token differ are single suffixes sorted, by all of their tokens. The bytes of
   stretches with one token meet in one bucket; if they are very many, their suffixes are dealt out one by one.

Sampled splitters range-partition the rows by their leading tokens, each bucket sorts its own
rows by multikey quicksort, and rows at a bucket's edges are compared with those beyond. As ranges may cut
through equal tokens, a string that fills much of the corpus is dealt out like any other.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.perfect_hash import mix
from cardwatch.llm.tables import saved

TOKEN = 40
BASE = 0x9E3779B97F4A7C15 | 1
#: Places within a chunk of a long text; a chunk's windows are looked at together.
PLACE_BITS = 19
PLACES = np.uint64((1 << PLACE_BITS) - 1)

WHOLE, SINGLE, BOTH = 1, 2, 3  # how a stretch goes on: repeated throughout, to be sorted by suffix, or both
#: Different stretches with one token whose bytes may meet in one bucket.
CROWD = 2000
#: Rows or suffixes that a bucket holds on average. A task sorts its bucket in memory, so their number grows with the corpus, not their size.
BUCKET_ROWS, BUCKET_SUFFIXES = 500_000, 3_000_000


@functools.lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    size = (1 << PLACE_BITS) + 1024
    with np.errstate(over="ignore"):
        return tuple(np.multiply.accumulate(np.array([1] + [x] * (size - 1), np.uint64)) for x in (BASE, pow(BASE, -1, 2**64)))


class Hashes:
    """Hashes of any stretch of a chunk of bytes."""

    def __init__(self, data: np.ndarray):
        up, self.down = _powers()
        with np.errstate(over="ignore"):
            self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(data * up[:len(data)], dtype=np.uint64)])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return (self.sums[stop] - self.sums[start]) * self.down[start]

    def tokens(self) -> np.ndarray:
        """The token at each place."""
        n = len(self.sums) - TOKEN
        with np.errstate(over="ignore"):
            return mix((self.sums[TOKEN:] - self.sums[:n]) * self.down[:n], 0)


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every `width` neighbouring values."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def chunks(data: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """(place, bytes) of chunks that together hold every string of `length` bytes once."""
    step = (1 << PLACE_BITS) - length
    for at in range(0, max(0, len(data) - length + 1), step):
        yield at, data[at:at + step + length - 1]


def stretches(data: np.ndarray, length: int) -> list[np.ndarray]:
    """Stretches of suffixes that share the leftmost smallest token in their first `length` bytes: arrays of
    that token, a hash of all bytes that the suffixes' strings cover, the first suffix's place and their number."""
    hashes = Hashes(data)
    tokens = hashes.tokens()
    low = _window_minima((tokens & ~PLACES) | np.arange(len(tokens), dtype=np.uint64), length - TOKEN + 1)
    first = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
    number = np.diff(np.concatenate([first, [len(low)]]))
    cover = mix(hashes.of(first, first + number + length - 1), 1) ^ number.astype(np.uint64)
    return [low[first] >> np.uint64(PLACE_BITS), cover, first, number]


def sort_order(columns: list[np.ndarray]) -> np.ndarray:
    """The order of rows by several columns, by multikey quicksort: rows are sorted by one column, and only
    those that it leaves equal go on to the next."""
    order = np.argsort(columns[0])
    if len(columns) == 1 or len(order) < 2:
        return order
    first = columns[0][order]
    group = np.concatenate([[0], np.cumsum(first[1:] != first[:-1])])
    tied = np.flatnonzero(np.bincount(group)[group] > 1)
    for column in columns[1:]:
        if not len(tied):
            break
        inner = np.lexsort((column[order[tied]], group[tied]))
        order[tied] = order[tied[inner]]
        value, own = column[order[tied]], group[tied]
        new = np.concatenate([[True], (value[1:] != value[:-1]) | (own[1:] != own[:-1])])
        part = np.cumsum(new)
        group[tied] = group.max() + part
        tied = tied[np.bincount(part)[part] > 1]
    return order


def _bucket(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
    found = list(batches)
    return [np.concatenate([b.column(i).to_numpy(zero_copy_only=False) for b in found]) for i in range(found[0].num_columns)] if found else []


def _runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted columns: the number of each row's run of equal values, and all runs' lengths."""
    new = np.zeros(len(columns[0]), bool)
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    run = np.cumsum(new)
    return run, np.bincount(run)


def _compare_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = _bucket(batches)
    if not rows or not len(rows[0]):
        return
    order = sort_order(rows[:2])
    token, cover, row, start, number = (c[order] for c in rows)
    tokens, token_size = _runs(token)
    covers, cover_size = _runs(token, cover)
    kinds = np.bincount(tokens[np.concatenate([[True], covers[1:] != covers[:-1]])])
    # Runs at the bucket's edges may go on in the next one, with other covers.
    differ = (kinds[tokens] > 1) | (tokens == 0) | (tokens == tokens[-1])
    whole = cover_size[covers] > 1
    leads = np.concatenate([[True], covers[1:] != covers[:-1]])
    how = np.where(whole, np.where(differ & leads, BOTH, WHOLE), np.where(differ, SINGLE, 0))
    # Buckets on both sides of an edge must agree, so tokens at an edge count as crowded.
    crowded = (kinds[tokens] > CROWD) | (tokens == 0) | (tokens == tokens[-1])
    keep = how > 0
    yield pa.RecordBatch.from_pydict({"row": row[keep], "start": start[keep], "number": number[keep],
                                      "how": pa.array(how[keep], pa.int32()), "token": pa.array(token[keep], mask=crowded[keep])})


def _leads(tokens: np.ndarray, start: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first token of suffixes, and the others up to `length` bytes, mixed into one."""
    rest = np.zeros(len(start), np.uint64)
    for i, step in enumerate([*range(TOKEN, length - TOKEN, TOKEN), length - TOKEN]):
        rest = mix(rest ^ tokens[start + step], i + 2)
    return tokens[start].view(np.int64), rest.view(np.int64)


def _compare_near(length: int):
    """Sorts all suffixes of a bucket's stretches and yields those that begin alike as (row, start, number)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, stretch, place, above = [], [], [], 0
        leads: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            found.append([batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)])
            data, number = batch.column(3), found[-1][2]
            size = number + length - 1
            at = 0
            while at < len(size):
                ends = np.cumsum(size[at:])
                n = max(1, int(np.searchsorted(ends, 1 << PLACE_BITS, "right")))
                joined = np.frombuffer(b"".join(data.slice(at, n).to_pylist()), np.uint8)
                own = number[at:at + n]
                inner = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
                leads.append(_leads(Hashes(joined).tokens(), np.repeat(ends[:n] - size[at:at + n], own) + inner, length))
                stretch.append(np.repeat(np.arange(at, at + n) + above, own))
                place.append(inner)
                at += n
            above += len(size)
        if not stretch:
            return
        lead, rest = (np.concatenate(x) for x in zip(*leads, strict=True))
        order = sort_order([lead, rest])
        runs, sizes = _runs(lead[order], rest[order])
        again = np.sort(order[sizes[runs] > 1])  # back in the order of stretches and places
        owner, inner = np.concatenate(stretch)[again], np.concatenate(place)[again]
        new = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (inner[1:] != inner[:-1] + 1)])[:len(owner)])
        row, start, _ = (np.concatenate(x) for x in zip(*found, strict=True))
        yield pa.RecordBatch.from_pydict({"row": row[owner[new]], "start": start[owner[new]] + inner[new],
                                          "number": np.diff(np.append(new, len(owner)))})
    return run


def _compare_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = _bucket(batches)
    if not rows or not len(rows[0]):
        return
    order = sort_order(rows[:2])
    lead, rest, row, start = (c[order] for c in rows)
    run, size = _runs(lead, rest)
    first = np.concatenate([[True], run[1:] != run[:-1]])
    edge = ((run == 0) | (run == run[-1])) & first
    keep = (size[run] > 1) | edge
    yield pa.RecordBatch.from_pydict({
        "row": row[keep], "start": start[keep], "repeated": (size[run] > 1)[keep],
        "lead": pa.array(lead[keep], mask=~edge[keep]), "rest": pa.array(rest[keep], mask=~edge[keep])})


def buckets(total: int, size: int) -> int:
    """How many buckets hold `total` rows or suffixes with `size` in each on average."""
    return total // size + 1


def repeated_suffixes(texts: DataFrame, length: int) -> DataFrame:
    """(row, start, number): suffixes whose first `length` bytes also begin another suffix of the corpus."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [[np.zeros(0, np.int64)] for _ in range(5)]
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                for at, data in chunks(np.frombuffer(text.as_buffer(), np.uint8), length):
                    token, cover, first, number = stretches(data, length)
                    for o, c in zip(out, (token.view(np.int64), cover.view(np.int64), np.full(len(first), row),
                                          first + at, number), strict=True):
                        o.append(c)
            yield pa.RecordBatch.from_pydict(dict(zip(("token", "cover", "row", "start", "number"), map(np.concatenate, out), strict=True)))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["row", "start", "number", "data", "token", "lead", "rest"]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        for batch in batches:
            near = []
            for row, text, wanted in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), strict=True):
                whole = np.frombuffer(text.as_buffer(), np.uint8)
                near += [(row, w["start"], w["number"], whole[w["start"]:w["start"] + w["number"] + length - 1].tobytes(), w["token"])
                         for w in wanted if w["token"] is not None]
                far = [(w["start"], w["number"]) for w in wanted if w["token"] is None]
                for at, data in chunks(whole, length) if far else ():
                    here = [np.arange(a - at, a - at + n) for a, n in far if at <= a < at + len(data) - length + 1]
                    if here:
                        start = np.concatenate(here)
                        lead, rest = _leads(Hashes(data).tokens(), start, length)
                        none = [pa.nulls(len(start), k) for k in kinds[2:5]]
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(start), row)), pa.array(start + at), *none,
                                                          pa.array(lead), pa.array(rest)], names=names)
            columns = list(zip(*near, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays([*(pa.array(c, k) for c, k in zip(columns, kinds, strict=False)),
                                              *(pa.nulls(len(near), k) for k in kinds[5:])], names=names)

    long_ = texts.where(F.octet_length("text") >= length)
    coarse = saved(long_.mapInArrow(scan, "token long, cover long, row long, start long, number long"), "stretches")
    found = saved(coarse.repartitionByRange(buckets(coarse.count(), BUCKET_ROWS), "token", "cover", "row", "start")
                   .mapInArrow(_compare_stretches, "row long, start long, number long, how int, token long"), "stretches")
    open_ = (found.where(F.col("how") != WHOLE).groupBy("row")
             .agg(F.collect_list(F.struct("start", "number", "token")).alias("wanted")))
    fine = saved(long_.join(open_.hint("shuffle_hash"), "row").select("row", "text", "wanted").mapInArrow(
        suffixes, "row long, start long, number long, data binary, token long, lead long, rest long"), "suffixes")
    close, apart = fine.agg(F.coalesce(F.sum("number"), F.lit(0)), F.count_if(F.col("token").isNull())).first()
    near = (fine.where("token IS NOT NULL").repartition(buckets(close, BUCKET_SUFFIXES), "token").select("row", "start", "number", "data")
            .mapInArrow(_compare_near(length), "row long, start long, number long"))
    pairs = saved(fine.where("token IS NULL").select("lead", "rest", "row", "start").repartitionByRange(
        buckets(apart, BUCKET_ROWS), "lead", "rest", "row", "start").mapInArrow(
        _compare_suffixes, "row long, start long, repeated boolean, lead long, rest long"), "suffixes")
    # At most two rows of each bucket stand for what lies at its edges.
    edges = pairs.where("lead IS NOT NULL")
    across = edges.join(F.broadcast(edges.groupBy("lead", "rest").count().where("count > 1")), ["lead", "rest"], "left_semi")
    one = F.lit(1).cast("long").alias("number")
    return (found.where(F.col("how") != SINGLE).select("row", "start", "number").unionByName(near)
            .unionByName(pairs.where("repeated").select("row", "start", one))
            .unionByName(across.select("row", "start", one)))


def drop_repeated_strings(docs: DataFrame, length: int = 200, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): every document's UTF-8 text without the bytes of strings of
    `length` bytes that also start elsewhere, in the same text or another. Overlaps count, and strings are judged on the input.

    A null text is empty, and texts shorter than `length` stay whole. Rows equal in key and text are taken for one
    document. `length` must be at least twice TOKEN.
    """
    rows = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("row", F.xxhash64("doc_id", "text"))
    cover = (repeated_suffixes(rows.select("row", "text"), length).groupBy("row")
             .agg(F.collect_list(F.struct("start", "number")).alias("cover")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, kept = [], []
            for text_, cover_ in zip(batch.column(1), batch.column(2), strict=True):
                data = np.frombuffer(text_.as_buffer(), np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                if cover_.is_valid:
                    start, number = (cover_.values.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
                    np.add.at(change, start, 1)
                    np.add.at(change, start + number + length - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                sizes.append((len(data), int(gone.sum()), spans))
                kept.append(data[~gone].tobytes() if spans else text_.as_buffer().to_pybytes())
            n = np.array(sizes, np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "n_bytes": n[:, 0], "n_removed": n[:, 1],
                                              "n_spans": n[:, 2], "kept": pa.array(kept, pa.binary())})

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.join(cover.hint("shuffle_hash"), "row", "left").select("doc_id", "text", "cover").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
