"""Cover trees and vector codes against brute force, on random numbers."""

import math

import numpy as np
import pytest

from cardwatch.llm import cover_tree, vector_codes


@pytest.mark.parametrize(("n", "width", "spread"), [(1, 3, 9), (7, 2, 1), (900, 1, 5), (2000, 4, 30), (1500, 6, 200)])
def test_subtrees_get_the_entries_of_all_their_points(n, width, spread):
    rng = np.random.default_rng(n)
    points = rng.normal(0, spread, (n, width)).astype(np.int64)
    points[n // 2:] = points[rng.integers(0, n, n - n // 2) // 4]  # many equal points
    tree = cover_tree.build(points)
    ordered = points[tree.order]
    assert sorted(tree.order.tolist()) == list(range(n))
    for begin, end, radius in tree.levels:
        for b, e, r in zip(begin, end, radius, strict=True):
            assert ((ordered[b:e] - ordered[b]) ** 2).sum(axis=1).max() <= r * r + 1e-6
    for entries in (points[:1], points[rng.integers(0, n, 40)], np.repeat(points[:1], 3, axis=0)):
        chosen = np.full(n, -1)
        for b, e, c in zip(*cover_tree.assign(tree, ordered, entries), strict=True):
            assert (chosen[b:e] == -1).all()
            chosen[b:e] = c
        assert (chosen == cover_tree.squared(ordered, entries).argmin(axis=1)).all()


def by_hand(rows, parts, entries, rounds):
    """Plain Lloyd's rounds over whole vectors: {key: (code, error)} and the codebooks."""
    rows = sorted((k, [math.floor(256 * x) for x in v]) for k, v in rows)
    width = len(rows[0][1]) // parts
    cut = [(k, [tuple(v[i * width:(i + 1) * width]) for i in range(parts)]) for k, v in rows]
    books = [[v[p] for _, v in cut[:entries]] for p in range(parts)]

    def nearest(part, p):
        return min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), i) for i, e in enumerate(books[p]))

    for _ in range(rounds):
        new = [list(b) for b in books]
        for p in range(parts):
            groups = {}
            for _, v in cut:
                groups.setdefault(nearest(v[p], p)[1], []).append(v[p])
            for i, g in groups.items():
                new[p][i] = tuple(sum(x) // len(g) for x in zip(*g, strict=True))
        books = new
    out = []
    for k, v in cut:
        best = [nearest(v[p], p) for p in range(parts)]
        out.append((k, bytes(i for _, i in best), sum(d for d, _ in best)))
    return sorted(out), books


def test_codes_equal_plain_rounds_with_odd_rows(spark):
    rng = np.random.default_rng(5)
    good = [(i, rng.normal(0, 0.2, 6).tolist()) for i in range(300)] + [(7, [0.5] * 6), (7, [0.25] * 6), (9, [0.5] * 6), (9, [0.5] * 6)]
    bad = [(1000, None), (1001, [float("nan")] * 6), (1002, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (1003, [float("inf")] * 6), (1004, [1.0]), (1005, [])]
    rows = [(k, v, "c", 1) for k, v in good + bad]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, code string, trees int").repartition(5)
    coded, books = vector_codes.encode(df, parts=3, entries=10)
    expect, expect_books = by_hand(good, 3, 10, 2)
    assert sorted((r.vec_id, bytes(r.code), r.error) for r in coded.collect()) == expect
    assert books.tolist() == [[list(e) for e in b] for b in expect_books]


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    coded, books = vector_codes.encode(spark.createDataFrame([(3, [1.0, 2.0])], schema), parts=2)
    assert [tuple(r) for r in coded.collect()] == [(3, b"\0\0", 0)] and books.tolist() == [[[256]], [[512]]]
    coded, _ = vector_codes.encode(spark.createDataFrame([(3, None)], schema))
    assert coded.columns == ["vec_id", "code", "error"] and coded.count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.encode(spark.createDataFrame([(3, [1.0, 2.0, 3.0])], schema), parts=2)
