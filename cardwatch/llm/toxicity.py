"""A toxicity classifier: logistic regression over hashed word n-grams, trained by FTRL-proximal.

Features are the distinct words, word stems, word pairs and pairs with one word between them of a whole text, hashed
into a table of 2**20 places. Each place has its own learning rate, and the L1 term leaves most weights at
zero, so the trained model is a short list of weights that every executor can hold.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 20
#: Lower-cases ASCII letters and turns every other ASCII character into a space.
FOLD = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
PAIR, SKIP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
CACHE_WORDS = 500_000
#: Bytes of a word's beginning that stand for its inflected and compound forms.
STEM = 6


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHE_WORDS:
            self.clear()
        value = self[word] = zlib.crc32(word) * 0x9E3779B97F4A7C15 % 2**64
        return value


_hashes = _Hashes()


def features(text: str | None) -> np.ndarray:
    """Table places of a text's words, stems, pairs and skip pairs, repeats included. An empty text has none."""
    words = (text or "").encode(errors="replace").translate(FOLD).split()
    h = np.array([_hashes[w] for w in words], np.uint64)
    stems = np.array([_hashes[w[:STEM]] for w in words], np.uint64)
    with np.errstate(over="ignore"):
        every = np.concatenate([h, stems, (h[:-1] * PAIR) ^ h[1:], (h[:-2] * SKIP) ^ h[2:]]) * PAIR
    return (every >> np.uint64(64 - BITS)).astype(np.int64)


class FollowTheLeader:
    """FTRL-proximal: z and n hold, per place, the adjusted sum of gradients and the sum of their squares."""

    def __init__(self, alpha: float = 2.0, beta: float = 1.0, l1: float = 4.0, l2: float = 0.1):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(2**BITS + 1), np.zeros(2**BITS + 1)  # the last place is the intercept

    def weights(self, at: np.ndarray) -> np.ndarray:
        z = self.z[at]
        l1 = np.where(at == 2**BITS, 0.0, self.l1)
        rate = (self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / rate)

    def learn(self, places: np.ndarray, label: int, importance: float = 1.0) -> None:
        at = np.append(np.unique(places), 2**BITS)
        w = self.weights(at)
        gradient = importance * (1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label)
        n = self.n[at]
        self.z[at] += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + gradient**2


def train(labelled: DataFrame, text: str = "text", label: str = "label", passes: int = 3,
          toxic_importance: float = 2.0) -> dict[int, float]:
    """Fit the model on a bounded sample of labelled rows and return its weights that are not zero.

    Toxic rows are the rarer ones and count `toxic_importance` times.

    The sample must fit one task, as each step builds on the one before. Rows with a null label are skipped. Without
    labelled rows the model is empty and scores every text 0.5.
    """
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(np.unique(features(t)), int(y)) for b in batches
                for t, y in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True) if y is not None]
        model = FollowTheLeader()
        order = np.random.default_rng(0)
        for _ in range(passes):
            for i in order.permutation(len(rows)):
                model.learn(*rows[i], toxic_importance if rows[i][1] else 1.0)
        weights = model.weights(np.arange(2**BITS + 1))
        at = np.flatnonzero(weights)
        yield pa.RecordBatch.from_pydict({"place": at, "weight": weights[at]})

    found = labelled.select(text, label).repartition(1).mapInArrow(fit, "place long, weight double").collect()
    return {r.place: r.weight for r in found}


def score(model: dict[int, float], text: Column) -> Column:
    """The probability that a whole text is toxic. Null and empty texts get the intercept's."""
    places, values = np.array(list(model), np.int64), np.array(list(model.values()))

    @F.pandas_udf("double")
    def run(texts: pd.Series) -> pd.Series:
        table = np.zeros(2**BITS + 1)
        table[places] = values
        out = np.empty(len(texts))
        for i, t in enumerate(texts):
            at = features(t)
            at = np.unique(at[table[at] != 0])
            out[i] = table[at].sum() + table[-1]
        return pd.Series(1 / (1 + np.exp(-np.clip(out, -35, 35))))

    return run(text)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """At most `rows` labelled documents as (text, label), the same ones on every run: those whose keys hash lowest."""
    chosen = (labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
              .select(F.col(key).alias("k"), F.col(label).alias("label"))
              .orderBy(F.xxhash64("k"), "k", "label").limit(rows))
    return docs.select(F.col(key).alias("k"), F.col(text).alias("text")).join(F.broadcast(chosen), "k").select("text", "label")
