"""Packing documents into training sequences of a fixed length, in order, by dynamic programming.

A sequence may end after a document, after a sentence or, in long stretches without either, after any few
tokens. The cheapest set of ends minimises padding plus a penalty for each end that truncates a document.
Because padding is linear in an end's position, the best previous end of each position is the minimum over
a sliding window, kept in a monotone queue: the work is linear in the number of possible ends.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.words import encoder

PIECE = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"
SENTENCE_ENDS = (".", "!", "?", "!!", "...", "。")
SENTENCE_PENALTY = 4
INNER_PENALTY = 24
#: Stretches of more tokens than this without a sentence end may be cut after every STEP tokens.
LONG_SENTENCE, STEP = 32, 16
#: Sequences decided together; the last one stays open and goes on into the next lot.
LOT = 64


def sequence_ends(at: list[int], penalty: list[int], length: int, go_on: bool = False) -> list[int]:
    """Choose ends among the ascending positions `at`, no more than `length` apart from each other and from 0, with the
    least padding plus penalties. Neighbours in `at` must be that close too.

    The last position is the last end, unless the tokens go on: then what follows the last end stays open, without padding."""
    at, penalty = [0, *at], [0, *penalty]
    cost, back = [0] * len(at), [0] * len(at)
    queue = deque([0])  # of positions whose cost + at rises; the best previous end comes first
    for j in range(1, len(at)):
        here = at[j]
        while here - at[queue[0]] > length:
            queue.popleft()
        i = queue[0]
        back[j] = i
        cost[j] = cost[i] + at[i] + length - here + penalty[j]
        total = cost[j] + here
        while queue and cost[queue[-1]] + at[queue[-1]] >= total:
            queue.pop()
        queue.append(j)
    j = len(at) - 1
    if go_on:
        j = min((i for i in range(len(at)) if at[-1] - at[i] < length), key=cost.__getitem__)
    out = []
    while j:
        out.append(at[j])
        j = back[j]
    return out[::-1]


def possible_ends(ids: np.ndarray, doc_ends: np.ndarray, is_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions after which the tokens of whole documents may be cut, ascending, with their penalties."""
    penalty = np.full(len(ids) + 1, INNER_PENALTY)
    penalty[1:][is_end[ids]] = SENTENCE_PENALTY
    penalty[doc_ends] = 0
    natural = np.concatenate([[0], np.flatnonzero(penalty < INNER_PENALTY)])
    gaps = np.diff(natural)
    steps = np.where(gaps > LONG_SENTENCE, (gaps - 1) // STEP, 0)
    inner = np.repeat(natural[:-1], steps) + STEP * (np.arange(1, steps.sum() + 1) - np.repeat(np.cumsum(steps) - steps, steps))
    at = np.sort(np.concatenate([natural[1:], inner]))
    return at, penalty[at]


def pack(docs: DataFrame, tokenizer: str, end_id: int, length: int = 4096, key: str = "doc_id",
         text: str = "text") -> DataFrame:
    """One row per piece of a document in a sequence: (doc_id, start, ids, doc_tokens, sequence_id, offset).

    Documents keep the order in which they are read; each partition fills its own sequences, so nothing is
    shuffled and at most one sequence per partition is left short. `ids` are little-endian unsigned 32-bit
    integers, `start` is the piece's place in its document. A null text is empty and holds `end_id` alone; null and
    repeated keys are packed like any other. An empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        end = np.array([end_id], words.dtype).tobytes()
        is_end = np.zeros(65536 if words.dtype.itemsize == 2 else words.tokenizer.get_vocab_size(), bool)
        for mark in SENTENCE_ENDS:
            is_end[words.tokenizer.encode(mark, add_special_tokens=False).ids[-1:]] = True
        sequence = TaskContext.get().partitionId() << 33
        # Tokens of the open sequence, where they may be cut, and what is left of the document that they end with, if any.
        ids, at, penalty = np.empty(0, words.dtype), np.empty(0, np.int64), np.empty(0, np.int64)
        docs: list[tuple[int | None, int, int]] = []  # key, tokens placed before, tokens in all
        encoded: list[bytes] = []
        waiting = 0

        def place(final: bool) -> pa.RecordBatch:
            """The pieces of all sequences that are complete."""
            nonlocal ids, at, penalty, docs, encoded, waiting, sequence
            new = np.frombuffer(b"".join(encoded), words.dtype)
            keys, before, sizes = zip(*docs, strict=True)
            before, sizes = np.array(before), np.array(sizes)
            doc_ends = np.cumsum(sizes - before)
            cuts, costs = possible_ends(new, doc_ends[len(docs) - len(encoded):] - len(ids), is_end)
            at, penalty = np.concatenate([at, cuts + len(ids)]), np.concatenate([penalty, costs])
            ids = np.concatenate([ids, new])
            ends = np.array(sequence_ends(at.tolist(), penalty.tolist(), length, not final))
            stop = ends[-1]
            bounds = np.union1d(doc_ends[doc_ends < stop], ends)
            begins = np.concatenate([[0], bounds[:-1]])
            doc, full = np.searchsorted(doc_ends, begins, side="right"), np.searchsorted(ends, begins, side="right")
            start = begins - (doc_ends - sizes)[doc]
            places = np.concatenate([[0], bounds]).astype(np.int32) * 4
            pieces = pa.Array.from_buffers(pa.binary(), len(bounds), [None, pa.py_buffer(places), pa.py_buffer(ids[:stop].astype("<u4"))])
            columns = [pa.array([keys[i] for i in doc.tolist()], pa.int64()), pa.array(start), pieces, pa.array(sizes[doc]),
                       pa.array(sequence + full), pa.array(begins - np.concatenate([[0], ends])[full])]
            sequence += len(ends)
            left = int(np.searchsorted(doc_ends, stop, side="right"))
            placed = np.maximum(before, stop - (doc_ends - sizes))
            docs = [(keys[i], int(placed[i]), int(sizes[i])) for i in range(left, len(keys))]
            ids, at, penalty, encoded, waiting = ids[stop:], at[at > stop] - stop, penalty[at > stop], [], waiting - int(stop)
            return pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for k, t in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                encoded.append(words.encode(t.as_py()) + end)
                size = len(encoded[-1]) // words.dtype.itemsize
                docs.append((k, 0, size))
                waiting += size
                if waiting >= LOT * length:
                    yield place(False)
        if docs:
            yield place(True)

    return docs.select(F.col(key).cast("long"), F.col(text)).mapInArrow(run, PIECE)
