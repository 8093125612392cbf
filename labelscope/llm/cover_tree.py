"""Exact top-k inner products by searching a query tree and a data tree together.

In a cover tree every node has a centre and a radius that covers all points
below it; a node's children have centres further apart than their common
covering radius. For two nodes the centres and radii bound all inner products
between their points. A pair of nodes is passed over when that bound is less
than the worst k-th best score in the query node's group.
"""

from __future__ import annotations

import io
from dataclasses import dataclass

import numpy as np

#: A node is split only into groups that hold this many points on average.
LEAF = 256
SHRINK = 1.4
#: Points of either side whose products are computed at once.
TILE = 1024


@dataclass
class CoverTree:
    """Points in tree order; node i holds points[start[i]:stop[i]] and has children first[i]:last[i]."""

    ids: np.ndarray
    points: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    first: np.ndarray
    last: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray) -> CoverTree:
        """Cut nodes into children breadth first while their points form groups.

        Points that lie far apart would need nearly a node each, which prunes
        nothing; they stay together in one leaf, in the order of their ids.
        """
        order = np.arange(len(ids))
        real = points.astype(np.float64)
        nodes = [[0, 0, len(ids), 0, 0]]
        centres, radii = [real[0]], [0.0]
        at = 0
        while at < len(nodes):
            _, start, stop, _, _ = nodes[at]
            rows = order[start:stop]
            away = np.sqrt(((real[rows] - centres[at]) ** 2).sum(1))
            radii[at] = float(away.max())
            nodes[at][3] = nodes[at][4] = len(nodes)
            cover, nearest, heads = radii[at] / SHRINK, np.zeros(len(rows), np.int64), [centres[at]]
            most = len(rows) // LEAF if radii[at] > 0 else 0
            if most > 1:
                while away.max() > cover and len(heads) <= most:
                    head = real[rows[int(np.argmax(away))]]
                    new = np.sqrt(((real[rows] - head) ** 2).sum(1))
                    closer = new < away
                    away[closer], nearest[closer] = new[closer], len(heads)
                    heads.append(head)
            if not 1 < len(heads) <= most:
                order[start:stop] = rows[np.argsort(ids[rows], kind="stable")]
            else:
                order[start:stop] = rows[np.argsort(nearest, kind="stable")]
                sizes = np.bincount(nearest, minlength=len(heads))
                for head, size in zip(heads, sizes):
                    if size:
                        nodes.append([0, start, start + int(size), 0, 0])
                        centres.append(head)
                        radii.append(0.0)
                        start += int(size)
                nodes[at][4] = len(nodes)
            at += 1
        table = np.array(nodes, np.int64)
        return cls(ids[order], points[order], np.array(centres), np.array(radii), *table[:, 1:].T)

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez_compressed(out, **vars(self))
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> CoverTree:
        with np.load(io.BytesIO(data)) as arrays:
            return cls(**arrays)


def _bounds(queries: CoverTree, data: CoverTree, q: np.ndarray, d: np.ndarray) -> np.ndarray:
    """Upper bounds of the inner products between nodes q and d, with room for rounding."""
    a, b, r, s = queries.centre[q], data.centre[d], queries.radius[q], data.radius[d]
    bound = (a * b).sum(1) + r * np.linalg.norm(b, axis=1) + s * np.linalg.norm(a, axis=1) + r * s
    return bound + 1e-9 * np.abs(bound) + 1e-3


def _merge(best: np.ndarray, found: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
    """Bring scored points, in the order of their ids, into the best ``k`` of each row, in place.

    At most k points of a row that tie for its last place are looked at, those
    with the smallest ids, so many equal vectors cost no more than others.
    """
    k = best.shape[1]
    rows = np.flatnonzero((scores >= best[:, -1:]).any(1))
    if not len(rows):
        return
    scores, least = scores[rows], best[rows, -1]
    if scores.shape[1] > k:
        least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
    tied = scores == least[:, None]
    row, column = np.nonzero((scores > least[:, None]) | (tied & (np.cumsum(tied, 1) <= k)))
    owner = np.concatenate([np.repeat(np.arange(len(rows)), k), row])
    values = np.concatenate([best[rows].ravel(), scores[row, column].astype(np.int64)])
    names = np.concatenate([found[rows].ravel(), ids[column]])
    order = np.lexsort((names, ~values, owner))
    top = order[np.searchsorted(owner[order], np.arange(len(rows)))[:, None] + np.arange(k)]
    best[rows], found[rows] = values[top], names[top]


def search(queries: CoverTree, data: CoverTree, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Best ``k`` data ids and scores of each query, best first, ties to the smaller id.

    A query's own id is no answer. Where answers are missing, the score is the
    least 64-bit integer.
    """
    count, lowest = len(queries.ids), np.iinfo(np.int64).min
    best = np.full((count, k), lowest)
    found = np.full((count, k), np.iinfo(np.int64).max)
    largest = max(np.abs(queries.points).max(), 1) * max(np.abs(data.points).max(), 1) * data.points.shape[1]
    exact = np.float64 if largest < 2**53 else np.int64
    left, right = queries.points.astype(exact), data.points.astype(exact)
    root = np.zeros(1, np.int64)
    stack = [(float(_bounds(queries, data, root, root)[0]), 0, 0)]
    while stack:
        bound, q, d = stack.pop()
        rows = slice(queries.start[q], queries.stop[q])
        if bound < best[rows, -1].min():
            continue
        below_q, below_d = (np.arange(t.first[n], t.last[n]) for t, n in ((queries, q), (data, d)))
        if len(below_q) and (not len(below_d) or queries.radius[q] >= data.radius[d]):
            pairs = below_q, np.full(len(below_q), d)
        elif len(below_d):
            pairs = np.full(len(below_d), q), below_d
        else:
            for i in range(queries.start[q], queries.stop[q], TILE):
                some = slice(i, min(i + TILE, queries.stop[q]))
                for j in range(data.start[d], data.stop[d], TILE):
                    points = slice(j, min(j + TILE, data.stop[d]))
                    scores = left[some] @ right[points].T
                    scores[queries.ids[some, None] == data.ids[points]] = lowest
                    _merge(best[some], found[some], scores, data.ids[points])
            continue
        bounds = _bounds(queries, data, *pairs)
        stack.extend((float(bounds[i]), int(pairs[0][i]), int(pairs[1][i])) for i in np.argsort(bounds))
    return found, best
