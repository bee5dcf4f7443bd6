"""Document fingerprints that tell how much two versions of a text differ.

A text becomes the set of its paragraphs, long ones in pieces of a few words. The letters before a space decide whether a
piece ends there, so an inserted word changes the pieces around it only. The fingerprint is an
invertible Bloom lookup table of their digests: each digest is added to three cells. Subtracting two tables cancels
what the texts share, and peeling cells that hold a single digest recovers those that differ. When too many
differ for the table's size, both texts are sketched again in larger ones.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.perfect_hash import mix

#: Words in a piece, on average.
PIECE_WORDS = 6
#: The first words are pieces of their own, so that versions of very short texts can be compared too.
FIRST_WORDS = 8
SPACE, BREAK = 32, 10
CELLS = 24
#: Texts sketched together.
STEP = 500
TABLES = 3
CHECK = np.uint64(0xFFFFFFFF)


def pieces(text: str) -> list[bytes]:
    """A text cut into its first words, then at line breaks and behind words whose last bytes say so."""
    first = text.split(None, FIRST_WORDS)
    out = [w.encode(errors="replace") for w in first[:FIRST_WORDS]]
    if len(first) <= FIRST_WORDS:
        return out
    rest = first[-1]
    while "  " in rest:  # it does not matter how far words are apart
        rest = rest.replace("  ", " ")
    # Four bytes in front let every gap look back that far.
    rest = b"    " + rest.encode(errors="replace")
    data = np.frombuffer(rest, np.uint8)
    gaps = np.flatnonzero((data == SPACE) | (data == BREAK))[4:]
    before = np.ndarray(len(rest) - 3, "<u4", rest, strides=1)[gaps - 4]
    ends = gaps[(data[gaps] == BREAK) | ((before * np.uint32(0x9E3779B1) >> np.uint32(16)) % np.uint32(PIECE_WORDS) == 0)].tolist()
    return out + [rest[a:b] for a, b in zip([4, *[e + 1 for e in ends]], [*ends, len(rest)], strict=True) if a < b]


def digests(text: str) -> np.ndarray:
    """Distinct digests of a text's pieces; the k-th copy of a piece has a digest of its own."""
    keys = np.sort(np.array(list(map(xxhash.xxh64_intdigest, pieces(text))), np.uint64))
    if len(keys) < 2:
        return keys
    new = np.concatenate([[True], keys[1:] != keys[:-1]])
    if new.all():
        return keys
    copy = np.arange(len(keys)) - np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))
    return np.where(copy > 0, mix(keys ^ mix(copy.astype(np.uint64), 7), 8), keys)


class Sketches:
    """Lookup tables of many texts side by side, so that all are filled and peeled together.

    cells: the size of each text's table, a multiple of TABLES.
    """

    def __init__(self, cells: np.ndarray):
        self.part = cells // TABLES
        self.first = np.concatenate([[0], np.cumsum(cells)])
        self.owner = np.repeat(np.arange(len(cells)), cells)
        self.counts = np.zeros(self.first[-1], np.int64)
        self.keys, self.checks = np.zeros(self.first[-1], np.uint64), np.zeros(self.first[-1], np.uint64)

    def toggle(self, text: np.ndarray, keys: np.ndarray, by: np.ndarray) -> None:
        """Add digests to the tables of their texts (by = 1) or take them out (by = -1)."""
        check = mix(keys, 2) & CHECK
        for t in range(TABLES):
            at = (mix(keys, 10 + t) >> np.uint64(1)).astype(np.int64) % self.part[text] + t * self.part[text] + self.first[text]
            np.add.at(self.counts, at, by)
            np.bitwise_xor.at(self.keys, at, keys)
            np.bitwise_xor.at(self.checks, at, check)

    def peel(self) -> tuple[np.ndarray, np.ndarray]:
        """Take out every digest that can be told, and return how many each text had and which texts were emptied."""
        told = np.zeros(len(self.part), np.int64)
        open_ = np.flatnonzero(np.abs(self.counts) == 1)
        while len(open_):
            single = open_[(np.abs(self.counts[open_]) == 1) & (mix(self.keys[open_], 2) & CHECK == self.checks[open_])]
            if not len(single):
                break
            text, keys, by = self.owner[single], self.keys[single], self.counts[single]
            order = np.lexsort((keys, text))
            text, keys, by = text[order], keys[order], by[order]
            new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])])
            text, keys, by = text[new], keys[new], by[new]
            self.toggle(text, keys, -by)
            told += np.bincount(text, minlength=len(told))
            open_ = np.flatnonzero(np.abs(self.counts) == 1)
        full = np.bincount(self.owner, (self.counts != 0) | (self.keys != 0), minlength=len(told)) > 0
        return told, ~full


def _flat(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    size = np.array([len(x) for x in sets], np.int64)
    return np.repeat(np.arange(len(sets)), size), np.concatenate([*sets, np.zeros(0, np.uint64)])


def fingerprints(sets: list[np.ndarray]) -> list[str]:
    """Each text's number of digests and its table of CELLS cells, in base 64."""
    table = Sketches(np.full(len(sets), CELLS))
    text, keys = _flat(sets)
    table.toggle(text, keys, np.ones(len(keys), np.int64))
    cells = np.zeros((len(sets), CELLS), [("count", "<i4"), ("key", "<u8"), ("check", "<u4")])
    for name, column in (("count", table.counts), ("key", table.keys), ("check", table.checks)):
        cells[name] = column.reshape(cells.shape)
    return [base64.b64encode(len(s).to_bytes(4, "little") + c.tobytes()).decode() for s, c in zip(sets, cells, strict=True)]


def likeness(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Shared digests over all digests, 0 to 1, for each pair of texts: tables are subtracted and peeled, and
    pairs with more differences than their table can tell are sketched again in a larger one."""
    sizes = np.array([[len(x), len(y)] for x, y in zip(a, b, strict=True)], np.int64).reshape(-1, 2)
    total, out = sizes.sum(axis=1), np.ones(len(a))
    cells = np.full(len(a), CELLS)
    # The sizes' difference is the least that a table must tell; smaller tables would fail.
    short = cells < np.abs(sizes[:, 0] - sizes[:, 1])
    left = np.arange(len(a))
    while len(left):
        cells[short] = np.maximum(2 * cells[short], TABLES * (total[short] // 2 + 1))
        table = Sketches(cells[left])
        for sets, by in ((a, 1), (b, -1)):
            text, keys = _flat([sets[i] for i in left.tolist()])
            table.toggle(text, keys, np.full(len(keys), by))
        apart, done = table.peel()
        some = total[left[done]]
        out[left[done]] = np.where(some > 0, (some - apart[done]) / np.maximum(1, some + apart[done]), 1.0)
        short = left = left[~done]
    return out


def compare_versions(rows: DataFrame, text: str, others: list[str], keep: list[str]) -> DataFrame:
    """The columns `keep`, `fingerprint` of the text, and for each other text column c `fingerprint_c` and `likeness_c`.

    Equal texts have equal fingerprints and likeness 1. A null text is empty; two texts without words are alike.
    """
    kept = rows.select(*keep).schema
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "fingerprint string",
                        *(f"`fingerprint_{c}` string, `likeness_{c}` double" for c in others)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, STEP):
                batch = whole.slice(at, STEP)
                texts = [[t or "" for t in column.to_pylist()] for column in batch.columns[len(keep):]]
                known = {t: digests(t) for t in set().union(*texts)}
                own, *rest = ([known[t] for t in column] for column in texts)
                out = [fingerprints(own)]
                for other in rest:
                    out += [fingerprints(other), likeness(own, other)]
                names = [*keep, "fingerprint", *(f"{k}_{c}" for c in others for k in ("fingerprint", "likeness"))]
                kinds = [pa.string(), *[pa.string(), pa.float64()] * len(others)]
                made = [pa.array(x, t) for x, t in zip(out, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], *made], names=names)

    return rows.select(*keep, F.col(text), *others).mapInArrow(run, schema)
