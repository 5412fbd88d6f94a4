"""Neighbour graphs over the vectors of one shard, as flat arrays.

All functions take unit vectors as rows. A graph is an array of neighbour
numbers, one row per vector, filled up with -1.
"""

from __future__ import annotations

import numpy as np


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def pruned_graph(vectors: np.ndarray, degree: int, slack: float = 1.0, candidates: int = 64) -> np.ndarray:
    """Links from each vector to near ones that lie in different directions.

    The nearest ``candidates`` are taken in order; one is linked unless an
    already linked one is nearer to it, by the factor ``slack``, than the vector
    itself. Links also go back, up to as many again, so that every vector can be
    reached. Costs the square of the shard's size, which is bounded.
    """
    n = len(vectors)
    k = min(candidates, n - 1)
    links = np.full((n, 2 * degree), -1, np.int32)
    if k < 1:
        return links
    for start in range(0, n, 512):
        rows = np.arange(start, min(n, start + 512))
        near = vectors[rows] @ vectors.T
        near[np.arange(len(rows)), rows] = -2
        ids = np.argpartition(-near, k - 1, axis=1)[:, :k]
        near = np.take_along_axis(near, ids, 1)
        order = np.argsort(-near, axis=1, kind="stable")
        ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
        among = vectors[ids]
        among = among @ among.transpose(0, 2, 1)
        open_, count = np.ones(ids.shape, bool), np.zeros(len(rows), int)
        for j in range(k):
            take = open_[:, j] & (count < degree)
            links[rows[take], count[take]] = ids[take, j]
            count += take
            # 1 - cosine orders like distance, and its square root scales like it
            open_ &= ~(take[:, None] & (slack**2 * (1 - among[:, j]) < 1 - near))
    source, place = np.nonzero(links[:, :degree] >= 0)
    target = links[source, place]
    order = np.lexsort((place, target))
    source, target = source[order], target[order]
    rank = np.arange(len(target)) - np.searchsorted(target, target)
    fits = rank < degree
    links[target[fits], degree + rank[fits]] = source[fits]
    return links


def beam_search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Greedy search for all queries at once: numbers and cosines of the ``width`` best found, best first.

    ``starts`` has one row of start vectors per query. Always goes on from the
    best vectors whose neighbours weren't looked at yet.
    """
    count, at_once = len(queries), 4
    rows = np.arange(count)[:, None]
    seen = np.zeros((count, len(vectors) + 1), bool)
    seen[:, -1] = True  # stands for the missing neighbour, -1
    ids = np.full((count, width), -1, np.int64)
    near = np.full((count, width), -3.0, vectors.dtype)
    done = np.ones((count, width), bool)
    fresh = starts
    while True:
        fresh = np.where(seen[rows, fresh], -1, fresh)
        fresh = np.sort(fresh, axis=1)
        fresh[:, 1:][fresh[:, 1:] == fresh[:, :-1]] = -1
        seen[rows, fresh] = True
        found = np.einsum("qd,qkd->qk", queries, vectors[fresh], optimize=True)
        found[fresh < 0] = -3
        ids, near = np.concatenate([ids, fresh], 1), np.concatenate([near, found], 1)
        done = np.concatenate([done, fresh < 0], 1)
        best = np.argsort(-near, axis=1, kind="stable")[:, :width]
        ids, near, done = (np.take_along_axis(x, best, 1) for x in (ids, near, done))
        if done.all():
            return ids, near
        next_ = np.argsort(done, axis=1, kind="stable")[:, :at_once]
        nodes = np.where(np.take_along_axis(done, next_, 1), -1, np.take_along_axis(ids, next_, 1))
        np.put_along_axis(done, next_, True, 1)
        fresh = np.where(nodes[:, :, None] < 0, -1, links[nodes]).reshape(count, -1).astype(np.int64)
