"""Importance resampling: drawing documents whose word n-grams look like those of a target set.

Words are cut by translating UTF-8 bytes through a 256-byte table and splitting at blanks. N-grams are counted in hashed
buckets, for the corpus and for the target. A document's weight is the sum of its n-grams' log ratios, and adding Gumbel
noise to the weights turns "the highest scores" into a draw without replacement.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.tables import saved

#: Lower-cases A-Z and blanks every byte that is neither an ASCII letter or digit nor part of a longer UTF-8 character.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
#: Words are taken from so many bytes at a time, so that a very long text needs little memory.
BLOCK = 1 << 20


def feature_counts(text: bytes | None, longest: int) -> Iterator[tuple[Counter, int]]:
    """For each block of a text, how often each crc32 of 1 to `longest` consecutive words, joined by a space, occurs, and
    its number of words. Runs across a block's border belong to the later block."""
    clean = (text or b"").translate(WORD_BYTES)
    begin, before = 0, []
    while begin < len(clean):
        end = clean.find(b" ", begin + BLOCK)
        end = len(clean) if end < 0 else end
        words = before + clean[begin:end].split()
        if longest == 1:
            counts = Counter()
            for word, n in Counter(words).items():
                counts[zlib.crc32(word)] += n
        else:
            runs = [zlib.crc32(w) for w in words]
            counts = Counter(runs[len(before):])
            for n in range(1, longest):
                runs = [zlib.crc32(w, zlib.crc32(b" ", run)) for run, w in zip(runs, words[n:], strict=False)]
                counts.update(runs[max(0, len(before) - n):])
        yield counts, len(words) - len(before)
        before = words[max(0, len(words) - longest + 1):]
        begin = end


def bucket_totals(texts: DataFrame, text: str, longest: int, buckets: int) -> list[int]:
    """How many features of all texts fall in each bucket. Each task sends one row per bucket at most."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()
        for batch in batches:
            for t in batch.column(0):
                for counts, _ in feature_counts(t.as_py(), longest):
                    for feature, n in counts.items():
                        total[feature % buckets] += n
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array(list(total.values()), pa.int64())], ["bucket", "n"])

    found = texts.select(F.col(text).cast("binary")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = [0] * buckets
    for row in found.collect():
        totals[row.bucket] = row.n
    return totals


def bucket_gains(corpus: list[int], target: list[int]) -> list[int]:
    """Each bucket's log ratio of its smoothed shares of the target and the corpus, in thousandths, rounded down."""
    n, s_all, t_all = len(corpus), float(sum(corpus)), float(sum(target))
    return [math.floor(1000 * math.log((t + 1.0) * (s_all + n) / ((s + 1.0) * (t_all + n)))) for s, t in zip(corpus, target, strict=True)]


def _weigh(gains: list[int], longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for t in batch.column(1):
                words = features = weight = 0
                for counts, n in feature_counts(t.as_py(), longest):
                    words += n
                    features += counts.total()
                    weight += sum(gains[f % len(gains)] * k for f, k in counts.items())
                rows.append((words, features, weight))
            columns = list(zip(*rows, strict=True)) or [[], [], []]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in columns)],
                                             ["doc_id", "n_words", "n_features", "weight"])
    return run


def ranked(rows: DataFrame, order: list) -> DataFrame:
    """Rows with their `place` in the given order, from 1. Rows are dealt out by ranges, so no task holds or sorts them all."""
    placed = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("_at", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("_at", 33)
    # One row per partition.
    sizes = sorted(tuple(r) for r in placed.groupBy(part.alias("part")).count().collect())
    before, total = [], 0
    for p, n in sizes:
        before.append((p, total))
        total += n
    starts = rows.sparkSession.createDataFrame(before, "_part long, _before long")
    return (placed.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn("place", F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1).drop("_at", "_part", "_before"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000, min_words: int = 20,
             seed: int = 2024, key: str = "doc_id", text: str = "text", target_text: str = "text") -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for every row of docs. The best `percent` of the documents with at least
    `min_words` words have a rank from 1, all others null.

    The noise of a document depends on the seed and its key only, so a draw can be repeated. Equal scores go to the smaller
    key, null keys first. Null and empty texts have no features and weight 0; repeated rows are scored and ranked one by
    one. Without documents the result is empty, without a target every feature counts by its rarity in the corpus. Other
    columns are ignored.
    """
    gains = bucket_gains(bucket_totals(docs, text, longest, buckets), bucket_totals(target, target_text, longest, buckets))
    weighed = docs.select(F.col(key).cast("long"), F.col(text).cast("binary")).mapInArrow(
        _weigh(gains, longest), "doc_id long, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("doc_id").cast("string")).cast("binary"), 256)
    noise = F.expr("CAST(floor(-1000D * ln(-ln((h + 0.5D) / 4294967296D))) AS long)")
    scored = (weighed.withColumn("h", F.conv(F.substring(digest, 1, 8), 16, 10).cast("double"))
              .withColumn("score", F.col("weight") + noise).withColumn("fit", F.col("n_words") >= min_words)
              .select("doc_id", "n_features", "weight", "score", "fit"))
    scored = saved(scored, "scored")
    drawn = scored.where("fit").count() * percent // 100
    placed = ranked(scored, [F.desc("fit"), F.desc("score"), F.asc_nulls_first("doc_id")])
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("fit") & (F.col("place") <= drawn), F.col("place")).alias("rank"))
