"""Trees of balls over points, grown from the middle out, that assign points to their nearest entry.

Anchors are spread over the points first, each as far from the others as can
be, and points move to a nearer anchor.  The anchors' balls are joined
upwards, closest first, and each ball is refined downwards in the same way.
Every ball knows the sum and the number of its points, so a ball whose points
all belong to one entry is counted without looking at them.

All points have whole numbers as components, and results are exact.
"""

from __future__ import annotations

import math

import numpy as np


def distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - centre) ** 2).sum(axis=1))


def nearest_anchors(points: np.ndarray, number: int) -> np.ndarray:
    """For each point the number of its anchor, among up to ``number`` anchors.

    A new anchor is the point farthest from its own.  It can only take points
    farther from their anchor than half the way between the two anchors.
    """
    owner, anchors, far = np.zeros(len(points), np.int64), [0], distances(points, points[0])
    while len(anchors) < number and far.max() > 0:
        new = int(far.argmax())
        half = distances(points[anchors], points[new]) / 2
        rivals = np.flatnonzero(far >= half[owner])
        away = distances(points[rivals], points[new])
        won = away < far[rivals]
        owner[rivals[won]], far[rivals[won]] = len(anchors), away[won]
        anchors.append(new)
    return owner


def _grown(points: np.ndarray, members: np.ndarray, leaf: int):
    """A leaf (its members) or a pair of subtrees."""
    if len(members) <= leaf:
        return members
    owner = nearest_anchors(points[members], math.ceil(math.sqrt(len(members))))
    groups = [members[owner == a] for a in np.unique(owner)]
    if len(groups) == 1:  # all points are equal
        return members
    balls: list = [_grown(points, g, leaf) for g in groups]
    centres = np.array([points[g].mean(axis=0) for g in groups])
    radii = np.array([distances(points[g], c).max() for g, c in zip(groups, centres, strict=True)])
    sizes = np.array(list(map(len, groups)), float)

    def joined(i: int) -> np.ndarray:
        """Radius of the ball around ball ``i`` and each other one."""
        apart = distances(centres, centres[i])
        return np.maximum((apart + radii + radii[i]) / 2, np.maximum(radii, radii[i]))

    cost = np.array([joined(i) for i in range(len(balls))])
    np.fill_diagonal(cost, np.inf)
    for _ in range(len(balls) - 1):
        a, b = sorted(map(int, divmod(int(cost.argmin()), len(balls))))
        balls[a] = balls[a], balls[b]
        radii[a] = cost[a, b]
        centres[a] = (centres[a] * sizes[a] + centres[b] * sizes[b]) / (sizes[a] + sizes[b])
        sizes[a] += sizes[b]
        gone = np.isinf(cost[a])
        gone[b] = True
        cost[a] = cost[:, a] = np.where(gone, np.inf, joined(a))
        cost[b] = cost[:, b] = np.inf
    return balls[0]


def node_type(width: int) -> np.dtype:
    """A ball: where its points begin and end in the order of the tree, its two parts, centre, radius and sum."""
    return np.dtype([("start", "<i4"), ("end", "<i4"), ("parts", "<i4", 2), ("radius", "<f8"), ("centre", "<f8", width), ("sum", "<i8", width)])


def anchor_tree(points: np.ndarray, leaf: int = 24) -> tuple[np.ndarray, np.ndarray]:
    """The order of the points in the tree, and its balls from the root down; leaves have no parts (0)."""
    order, rows, waiting = [], [], [(_grown(points.astype(float), np.arange(len(points)), leaf), -1, 0)]
    begin = 0
    while waiting:
        ball, parent, side = waiting.pop()
        if parent >= 0:
            rows[parent][1][side] = len(rows)
        rows.append([begin, [0, 0], 0])
        if isinstance(ball, tuple):
            waiting += [(ball[1], len(rows) - 1, 1), (ball[0], len(rows) - 1, 0)]
        else:
            order.append(ball)
            begin += len(ball)
            rows[-1][2] = begin
    nodes = np.zeros(len(rows), node_type(points.shape[1]))
    order = np.concatenate(order).astype("<i4")
    held = points[order]
    for i in reversed(range(len(rows))):
        start, parts, end = rows[i]
        end = rows[i][2] = end or rows[parts[1]][2]
        total = held[start:end].sum(axis=0)
        centre = total / (end - start)
        nodes[i] = start, end, parts, distances(held[start:end], centre).max(), centre, total
    return order, nodes


def assign(points: np.ndarray, nodes: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of each point, ties to the lower number, and per entry the number and sum of its points.

    ``points`` are in the order of the tree.  Each ball inherits the entries
    that its parent left possible and drops those that are farther than
    another one for all of its points.  A ball with one entry left is wholly
    owned by it; in a leaf the points themselves are compared.
    """
    nearest = np.zeros(len(points), np.int64)
    counts, sums = np.zeros(len(entries), np.int64), np.zeros(entries.shape, np.int64)
    between = np.sqrt(((entries[:, None] - entries) ** 2).sum(axis=2).astype(float))
    ball, possible = np.zeros(1, np.int64), np.ones((1, len(entries)), bool)
    while len(ball):
        now = nodes[ball]
        away = ((now["centre"][:, None] - entries) ** 2).sum(axis=2)
        best = np.where(possible, away, np.inf).argmin(axis=1)
        own = away[np.arange(len(ball)), best][:, None]
        reach = 2 * now["radius"][:, None] * between[best]
        possible = possible & (away - own - reach <= 1e-9 * (away + own + reach) + 1e-6)
        owned = possible.sum(axis=1) == 1
        for i in np.flatnonzero(owned):
            nearest[now["start"][i] : now["end"][i]] = best[i]
        np.add.at(counts, best[owned], (now["end"] - now["start"])[owned])
        np.add.at(sums, best[owned], now["sum"][owned])
        open_leaf = ~owned & (now["parts"][:, 1] == 0)
        if open_leaf.any():
            lengths = (now["end"] - now["start"])[open_leaf]
            at = np.repeat(now["start"][open_leaf] - np.r_[0, lengths.cumsum()[:-1]], lengths) + np.arange(lengths.sum())
            exact = ((points[at][:, None] - entries) ** 2).sum(axis=2)
            exact[~np.repeat(possible[open_leaf], lengths, axis=0)] = np.iinfo(np.int64).max
            nearest[at] = exact.argmin(axis=1)
            np.add.at(counts, nearest[at], 1)
            np.add.at(sums, nearest[at], points[at])
        inner = ~owned & ~open_leaf
        ball, possible = now["parts"][inner].ravel().astype(np.int64), np.repeat(possible[inner], 2, axis=0)
    return nearest, counts, sums
