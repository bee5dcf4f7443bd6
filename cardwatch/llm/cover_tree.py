"""Cover trees over integer points, in numpy, and nearest-centre assignment of whole subtrees.

A tree orders its points so that every node is a range of neighbours whose first point is the node's centre. Children
lie within half their parent's cover distance of their own centre, and centres of one parent are further apart than that.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Nodes of no more points than this are not split.
LEAF = 8
#: More than the rounding error of any distance between points with components below 2**24.
SLACK = 1e-3


class CoverTree(NamedTuple):
    order: np.ndarray  # rows of the points in tree order
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]  # first place, place after the last, radius; ascending


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of every row of `a` to every row of `b`."""
    total = np.zeros((len(a), len(b)), np.int64)
    for i in range(a.shape[1]):
        total += (a[:, i, None] - b[None, :, i]) ** 2
    return total


def build(points: np.ndarray) -> CoverTree:
    """A cover tree of the rows of an int64 matrix that has at least one row. Equal points end up in one node."""
    n = len(points)
    order = np.arange(n)
    radius = np.sqrt(((points - points[0]) ** 2).sum(axis=1).max(keepdims=True))
    levels = [(np.array([0]), np.array([n]), radius)]
    cover = radius  # what each node's points may be away from its centre at most
    while True:
        begin, end, radius = levels[-1]
        split = (end - begin > LEAF) & (radius > 0)
        if not split.any():
            return CoverTree(order, levels)
        begin, size, cover = begin[split], (end - begin)[split], np.minimum(cover, radius)[split] / 2
        node = np.repeat(np.arange(len(begin)), size)
        place = np.arange(len(node)) + np.repeat(begin - np.concatenate([[0], np.cumsum(size)[:-1]]), size)
        here = points[order[place]]
        centre, away = np.empty(len(node), np.int64), np.empty(len(node))
        open_ = np.arange(len(node))
        while len(open_):  # the first open point of every node becomes a centre and takes all points near it
            of = node[open_]
            first = np.concatenate([[True], of[1:] != of[:-1]])
            nearest = open_[first][np.cumsum(first) - 1]
            distance = np.sqrt(((here[open_] - here[nearest]) ** 2).sum(axis=1))
            taken = distance <= cover[of]
            centre[open_[taken]], away[open_[taken]] = nearest[taken], distance[taken]
            open_ = open_[~taken]
        by_centre = np.argsort(centre, kind="stable")
        order[place] = order[place[by_centre]]
        starts = np.flatnonzero(np.diff(centre[by_centre], prepend=-1))
        sizes = np.diff(starts, append=len(node))
        levels.append((place[starts], place[starts] + sizes, np.maximum.reduceat(away[by_centre], starts)))
        cover = cover[node[by_centre[starts]]]


def assign(tree: CoverTree, ordered: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges (first place, place after the last, entry) that cover all points once, each with its nearest entry, ties to the
    lower one. `ordered` are the points in tree order.

    A node's points all share its centre's entry if every other entry is further away by more than the node's diameter.
    Only nodes for which that is open are looked into, down to single points.
    """
    begins, ends, chosen = [], [], []
    open_begin, open_end = np.array([0]), np.array([len(ordered)])
    for begin, end, radius in tree.levels:
        at = np.searchsorted(open_begin, begin, side="right") - 1
        inside = (at >= 0) & (begin < open_end[np.maximum(at, 0)]) if len(open_begin) else np.zeros(len(begin), bool)
        begin, end, radius = begin[inside], end[inside], radius[inside]
        if not len(begin):
            break
        distances = squared(ordered[begin], entries)
        entry = distances.argmin(axis=1)
        if len(entries) > 1:
            two = np.sqrt(np.partition(distances, 1, axis=1)[:, :2])
            settled = (radius == 0) | (two[:, 1] - two[:, 0] > 2 * radius + SLACK)
        else:
            settled = np.ones(len(begin), bool)
        begins.append(begin[settled])
        ends.append(end[settled])
        chosen.append(entry[settled])
        leaf = ~settled & (end - begin <= LEAF)
        size = (end - begin)[leaf]
        single = np.repeat(begin[leaf] - np.concatenate([[0], np.cumsum(size)[:-1]])[:len(size)], size) + np.arange(size.sum())
        begins.append(single)
        ends.append(single + 1)
        chosen.append(squared(ordered[single], entries).argmin(axis=1))
        open_begin, open_end = begin[~settled & ~leaf], end[~settled & ~leaf]
    return np.concatenate(begins), np.concatenate(ends), np.concatenate(chosen)
