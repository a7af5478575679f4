"""Hierarchical navigable small-world graphs over unit vectors, in arrays.

The vectors of a graph stand in random order. The first sixteenth of them also
forms a coarser graph, and so on up to a handful. A search starts there and
follows links to nearer vectors level by level, keeping the best ``beam`` found.
Vectors are inserted, and searched for, many at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_LINKS = 12
_MOST_LINKS = 24
_COARSER = 16
_AT_ONCE = 256
_WHOLE_AT_ONCE = 128
_STEP = 4


def levels_of(n: int) -> list[int]:
    """The number of vectors in each level, finest first."""
    sizes = [n]
    while sizes[-1] > _AT_ONCE:
        sizes.append(max(_COARSER, sizes[-1] // _COARSER))
    return sizes


def _best(ids: np.ndarray, scores: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.argsort(-scores, axis=1, kind="stable")[:, :keep]
    return np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1), order


def _walk(vectors: np.ndarray, links: np.ndarray, size: int, asked: np.ndarray, start: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest vectors that a beam search over the first ``size`` ones finds from ``start``; -1 fills up."""
    rows = np.arange(len(asked))[:, None]
    seen = np.zeros((len(asked), size + 1), bool)  # the last column takes what is missing
    seen[rows, start] = True
    seen[:, size] = True
    scores = np.where(start >= 0, np.einsum("qcd,qd->qc", vectors[start], asked), -2)
    ids, scores, _ = _best(start, scores, beam)
    expanded = ids < 0
    while not expanded.all():
        turn = np.argsort(expanded, axis=1, kind="stable")[:, :_STEP]  # the best that are not expanded yet
        fresh = ~np.take_along_axis(expanded, turn, 1)
        near = np.where(fresh[:, :, None], links[np.take_along_axis(ids, turn, 1)], -1).reshape(len(asked), -1)
        near = np.where(near < size, near, -1)
        np.put_along_axis(expanded, turn, True, 1)
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near = np.where(seen[rows, near], -1, near)
        seen[rows, near] = True
        found = np.full(near.shape, -2, np.float32)
        q, c = np.nonzero(near >= 0)
        found[q, c] = np.einsum("nd,nd->n", vectors[near[q, c]], asked[q])
        ids, scores, order = _best(np.hstack((ids, near)), np.hstack((scores, found)), beam)
        expanded = np.take_along_axis(np.hstack((expanded, near < 0)), order, 1)
    return ids, scores


def search(vectors: np.ndarray, graph: list[np.ndarray], asked: np.ndarray, beam: int, level: int = 0,
           size: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Positions and cosines of the vectors found for each one asked, best first."""
    top = len(graph) - 1
    coarse = min(len(graph[top]), size or len(graph[top]))
    start = np.broadcast_to(np.arange(coarse), (len(asked), coarse))
    for at in range(top, level - 1, -1):
        limit = min(len(graph[at]), size or len(graph[at]))
        ids, scores = _walk(vectors, graph[at], limit, asked, start, beam if at == level else 8)
        start = ids
    return ids, scores


def _spread(ids: np.ndarray, scores: np.ndarray, vectors: np.ndarray, keep: int) -> np.ndarray:
    """Of each row's candidates, best first, those nearer to the row than to any one kept before."""
    between = np.einsum("qad,qbd->qab", vectors[ids], vectors[ids])
    kept = np.zeros(ids.shape, bool)
    for c in range(ids.shape[1]):
        nearest = np.where(kept, between[:, c], -2).max(axis=1)
        kept[:, c] = (ids[:, c] >= 0) & (scores[:, c] > nearest) & (kept.sum(axis=1) < keep)
    kept |= (ids >= 0) & (np.cumsum(~kept, axis=1) <= 2)  # and two of the nearest others
    return kept


def build(vectors: np.ndarray, beam: int = 32) -> list[np.ndarray]:
    """The links of each level, finest first: one row for each vector, filled up with -1."""
    sizes = levels_of(len(vectors))
    graph = [np.full((n, _MOST_LINKS), -1, np.int64) for n in sizes]
    for level in range(len(sizes) - 1, -1, -1):
        links, used = graph[level], np.zeros(sizes[level], int)

        def link(a: int, b: int, links: np.ndarray = links, used: np.ndarray = used) -> None:
            if used[a] < _MOST_LINKS:
                links[a, used[a]] = b
                used[a] += 1
                return
            near = np.append(links[a], b)[None]
            near, scores, _ = _best(near, (vectors[near[0]] @ vectors[a])[None], _MOST_LINKS + 1)
            chosen = near[_spread(near, scores, vectors, _LINKS)][:_MOST_LINKS]
            links[a], used[a] = -1, len(chosen)
            links[a, :len(chosen)] = chosen

        for low in range(0, sizes[level], _AT_ONCE):
            high = min(low + _AT_ONCE, sizes[level])
            new = vectors[low:high]
            own = new @ new.T
            np.fill_diagonal(own, -2)
            ids, scores, _ = _best(np.broadcast_to(np.arange(low, high), own.shape), own, beam)
            ids = np.where(scores > -2, ids, -1)
            if low:
                upper = graph[:level] + [links] + graph[level + 1:]
                old_ids, old_scores = search(vectors, upper, new, beam, level, low)
                ids, scores, _ = _best(np.hstack((ids, old_ids)), np.hstack((scores, old_scores)), beam)
            kept = _spread(ids, scores, vectors, _LINKS)
            for row, position in enumerate(range(low, high)):
                for other in ids[row][kept[row]].tolist():
                    link(position, other)
                    link(other, position)
    return graph


def links_above(vectors: np.ndarray, graph: list[np.ndarray], asked: np.ndarray, least: float, beam: int = 32,
                audited: int = 512, least_recall: float = 0.99, own: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (position asked, position in the graph) with a cosine of at least ``least``, to be verified.

    They come in parts, as a large group of near copies has more of them than fit in memory. A sample of the vectors asked is also compared with the whole graph. While the
    beam finds too small a share of the links of its average vector, it is doubled. Where it ends among
    links, so that there may be more, it is widened to the whole graph for that vector, which
    then says nothing about recall. ``own`` says that the graph's own vectors are asked, in its order; each pair then comes once.
    """
    sample = np.linspace(0, len(asked) - 1, min(audited, len(asked))).astype(int)
    truth = asked[sample] @ vectors.T >= least
    if own:
        truth[np.arange(len(sample)), sample] = False  # every vector finds itself
    while beam < len(vectors):
        ids, scores = search(vectors, graph, asked[sample], beam)
        hit = truth & False
        row, column = np.nonzero((ids >= 0) & (scores >= least))
        hit[row, ids[row, column]] = True
        told = truth.any(axis=1) & (scores[:, -1] < least)
        if not told.any() or ((hit & truth)[told].sum(axis=1) / truth[told].sum(axis=1)).mean() >= least_recall:
            break
        beam *= 2
    whole = np.ones(len(asked), bool)
    if beam < len(vectors):
        a, b = [], []
        for low in range(0, len(asked), _AT_ONCE):
            ids, scores = search(vectors, graph, asked[low:low + _AT_ONCE], beam)
            whole[low:low + _AT_ONCE] = scores[:, -1] >= least
            row, column = np.nonzero((ids >= 0) & (scores >= least) & (scores[:, -1:] < least))
            a.append(row + low)
            b.append(ids[row, column])
        a, b = np.concatenate(a), np.concatenate(b)
        if own:  # either of two vectors may have found the other
            pair = np.unique(np.minimum(a, b) * len(vectors) + np.maximum(a, b))
            a, b = pair // len(vectors), pair % len(vectors)
            once = (a != b) & ~whole[a] & ~whole[b]
            a, b = a[once], b[once]
        yield a, b
    at = np.flatnonzero(whole)
    for low in range(0, len(at), _WHOLE_AT_ONCE):
        part = at[low:low + _WHOLE_AT_ONCE]
        row, b = np.nonzero(asked[part] @ vectors.T >= least)
        a = part[row]
        if own:
            once = (a != b) & (~whole[b] | (a < b))
            a, b = a[once], b[once]
        yield a, b
