"""Importance resampling against a plain version, on made-up texts."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from cardwatch.llm import importance


def features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [zlib.crc32(" ".join(words[i:i + n]).encode()) for n in range(1, longest + 1) for i in range(len(words) - n + 1)], len(words)


def by_hand(docs, target, percent, longest, buckets, min_words):
    cut = [(k, *features(t, longest)) for k, t in docs]
    s, t = Counter(f % buckets for _, fs, _ in cut for f in fs), Counter(f % buckets for x in target for f in features(x, longest)[0])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    rows = []
    for k, fs, words in cut:
        h = int(hashlib.sha256(f"2024:{k}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[f % buckets] for f in fs)
        rows.append((-(weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))), k, len(fs), weight, words))
    fit = sorted(r for r in rows if r[4] >= min_words)
    rank = {r: i for i, r in enumerate(fit[:len(fit) * percent // 100], 1)}
    return sorted((k, n, weight, -score, rank.get((score, k, n, weight, words))) for score, k, n, weight, words in rows)


@pytest.mark.parametrize("longest", [1, 3])
def test_equals_a_plain_version(spark, monkeypatch, longest):
    monkeypatch.setattr(importance, "BLOCK", 40)
    words = "Red green BLUE über straße x1 of. and-or 東京 the".split()
    docs = [(i, " ".join(words[(i * k * k + k) % len(words)] for k in range(i % 60))) for i in range(200)]
    docs += [(300, None), (301, ""), (302, "..."), (303, "word " * 30_000), (304, "w" * 100_000)]
    target = ["green green straße", None, "the Tokyo 東京"]
    found = importance.resample(spark.createDataFrame([(*d, 5) for d in docs], "doc_id long, text string, weight int").repartition(7),
                                spark.createDataFrame([(t,) for t in target], "text string"), 30, longest, 50, 10)
    # Workers have their own BLOCK; the block borders are tested below.
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == by_hand(docs, target, 30, longest, 50, 10)
    text = " ".join(words * 20)
    blocks = list(importance.feature_counts(text.encode(), longest))
    assert len(blocks) > 10
    assert sum((c for c, _ in blocks), Counter()) == Counter(features(text, longest)[0])
    assert sum(n for _, n in blocks) == features(text, longest)[1]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert importance.resample(none, none).count() == 0
    one = spark.createDataFrame([(None, "a b"), (None, "a b")], "doc_id long, text string")
    assert [r.rank for r in importance.resample(one, none, percent=100, min_words=1).orderBy("rank").collect()] == [1, 2]
