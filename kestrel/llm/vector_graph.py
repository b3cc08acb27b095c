"""A robust-pruned proximity graph over the vectors of one shard, and range search on it.

Vectors are rows of unit length; nearness is their dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

NONE = -1


def prune_neighbours(vectors: np.ndarray, degree: int = 16, candidates: int = 32, alpha: float = 1.2,
                     rows: int = 200) -> np.ndarray:
    """Up to ``degree`` neighbours of every vector, as positions; -1 where there are fewer.

    A vector's nearest candidates are taken in order, and each one taken rules
    out those that are closer to it than to the vector, by a factor of
    ``alpha``: they can be reached through it.
    """
    n, vectors = len(vectors), vectors.astype(np.float32)
    out = np.full((n, degree), NONE)
    count = min(candidates, n - 1)
    if count < 1:
        return out
    for a in range(0, n, rows):
        part = vectors[a:a + rows]
        near = part @ vectors.T
        own = np.arange(len(part))
        near[own, own + a] = -np.inf
        found = np.argpartition(-near, count - 1, axis=1)[:, :count] if count < n - 1 else np.argsort(-near, axis=1)[:, :count]
        order = np.argsort(-np.take_along_axis(near, found, 1), axis=1, kind="stable")
        found = np.take_along_axis(found, order, 1)
        distance = 1 - np.take_along_axis(near, found, 1)
        others, alive = vectors[found], np.ones(found.shape, bool)
        # Whether a candidate, once taken, rules out another; each vector rules out itself.
        closer = alpha * (1 - others @ others.transpose(0, 2, 1)) <= distance[:, None, :]
        closer[:, np.arange(count), np.arange(count)] = True
        for k in range(degree):
            first = alive.argmax(axis=1)
            going = alive[own, first]
            if not going.any():
                break
            out[a + own[going], k] = found[own, first][going]
            alive &= ~closer[own, first]
    return out


def medoid(vectors: np.ndarray) -> int:
    """The vector nearest to the mean."""
    return int((vectors @ vectors.mean(axis=0)).argmax())


def search_range(vectors: np.ndarray, bounds: np.ndarray, neighbours: np.ndarray, queries: np.ndarray, least: float,
                 reach: float = 0.7, rows: int = 100) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs ``(query, found)`` of positions with a dot product of at least ``least``, themselves excluded.

    The neighbours of vector i are ``neighbours[bounds[i]:bounds[i + 1]]``.  A
    query walks from the medoid to ever nearer vectors.  From where it ends,
    and from the query's own place, the search widens over all neighbours
    with a dot product of at least ``reach``, which lies below ``least`` so that
    a ring of farther vectors cannot hide nearer ones.
    """
    start, degree = medoid(vectors), np.diff(bounds)

    def around(nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The neighbours of all ``nodes``, and the place of the node each belongs to."""
        count = degree[nodes]
        owner = np.repeat(np.arange(len(nodes)), count)
        return owner, neighbours[np.arange(len(owner)) + np.repeat(bounds[nodes] - (np.cumsum(count) - count), count)]

    for a in range(0, len(queries), rows):
        some = queries[a:a + rows]
        own = np.arange(len(some))
        at = np.full(len(some), start)
        score = vectors[some] @ vectors[start]
        moving = own
        while len(moving):
            owner, node = around(at[moving])
            near = np.einsum("nd,nd->n", vectors[some[moving[owner]]], vectors[node])
            order = np.lexsort((near, owner))
            best = order[np.append(owner[order][1:] != owner[order][:-1], True)] if len(order) else order
            best = best[near[best] > score[moving[owner[best]]]]
            moving = moving[owner[best]]
            at[moving], score[moving] = node[best], near[best]
        seen = np.zeros((len(some), len(vectors)), bool)
        seen[own, at] = seen[own, some] = True
        query, node = np.nonzero(seen)
        while len(query):
            near = np.einsum("nd,nd->n", vectors[some[query]], vectors[node])
            linked = (near >= least) & (some[query] != node)
            yield some[query[linked]], node[linked]
            query, node = query[near >= reach], node[near >= reach]
            before = seen.copy()
            for part in range(0, len(query), 20_000):
                owner, other = around(node[part:part + 20_000])
                seen[query[part:part + 20_000][owner], other] = True
            query, node = np.nonzero(seen & ~before)
