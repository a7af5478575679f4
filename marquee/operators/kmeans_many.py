"""Many k-means fits over the same rows in one pass per round.

A k sweep (k = 2..26, ten seeded restarts, two feature spaces) is 500
independent fits. Run one by one, each fit's ~20 rounds are separate Spark
jobs, and the job overhead dwarfs the arithmetic. Here every round of every
fit advances together: each task reads its slice of the rows once, computes
nearest centres for all fits with numpy, and emits per-(fit, cluster)
partial sums; Spark shuffles and adds those partials (a few thousand small
rows), and only the new centres return to the driver. Per round the work is
one scan of the data, whatever the number of fits.

Semantics per fit follow MLlib's k-means: a k-means|| start (a uniform
first candidate, two rounds that each keep every row with probability
proportional to its squared distance to the candidates, then a weighted
k-means++ on the few candidates) or, optionally, plain k-means++ (one scan
per centre); then Lloyd rounds with mean updates, an empty cluster keeps
its centre, stop after ``max_iter`` rounds or when no centre moves more than
``tol``. Sampling uses a keyed hash of (fit seed, step, row id), so the
start does not depend on partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MASK = np.uint64(0xFFFFFFFFFFFFFFFF)


def _mix(x: np.ndarray) -> np.ndarray:
    """splitmix64 finaliser on uint64 arrays (wrapping arithmetic)."""
    with np.errstate(over="ignore"):
        x = (x + np.uint64(0x9E3779B97F4A7C15)) & _MASK
        x = ((x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)) & _MASK
        x = ((x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)) & _MASK
        return x ^ (x >> np.uint64(31))


def keyed_uniforms(ids: np.ndarray, seed, step: int) -> np.ndarray:
    """Uniforms in (0, 1) from (seed, step, id), identical on every layout.

    With an array of seeds the result is (len(ids), len(seeds)).
    """
    seeds = np.atleast_1d(np.asarray(seed, dtype=np.int64)) & 0xFFFFFFFF
    with np.errstate(over="ignore"):
        base = _mix(seeds.astype(np.uint64) * np.uint64(0x100000001B3) + np.uint64(step))
        x = _mix(ids.astype(np.int64).view(np.uint64)[:, None] ^ base[None, :])
    u = ((x >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)
    return u[:, 0] if np.ndim(seed) == 0 else u


@dataclass
class Fit:
    """One k-means fit: its feature space, k, seed and evolving state."""
    space: str
    k: int
    seed: int
    centres: list = field(default_factory=list)
    rounds: int = 0
    converged: bool = False


def _dist2(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Squared distances (n x k), computed exactly per dimension."""
    d = np.zeros((x.shape[0], c.shape[0]))
    for j in range(c.shape[1]):
        diff = x[:, j:j + 1] - c[None, :, j]
        d += diff * diff
    return d


def _batches(iterator, spaces: dict[str, list[str]], id_col: str):
    for pdf in iterator:
        if len(pdf) == 0:
            continue
        yield (pdf[id_col].to_numpy(dtype=np.int64),
               {s: pdf[cols].to_numpy(dtype=np.float64) for s, cols in spaces.items()})


def _padded(centre_sets: list[np.ndarray], dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Stack per-fit centre sets (k_i x d) into (F, K, d) with K = max k_i;
    the padding slots get an infinite squared norm so they are never
    nearest."""
    k_max = max(len(c) for c in centre_sets)
    cp = np.zeros((len(centre_sets), k_max, dims))
    sq = np.full((len(centre_sets), k_max), np.inf)
    for i, c in enumerate(centre_sets):
        c = np.asarray(c, dtype=float).reshape(-1, dims)
        cp[i, :len(c)] = c
        sq[i, :len(c)] = (c * c).sum(axis=1)
    return cp, sq


def _chunks(n: int, width: int, budget: int = 4_000_000):
    step = max(1, budget // max(width, 1))
    for start in range(0, n, step):
        yield slice(start, min(n, start + step))


def _nearest_all(x: np.ndarray, cp: np.ndarray, sq: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every row and fit: the nearest centre (lowest index on ties) and
    its squared distance, via |x|^2 - 2 x.c + |c|^2.

    Fits with equally many centres share one matrix product per chunk of rows, so
    no work goes into padding. It gives |c|^2 - 2 x.c at once, and chunks are small
    enough to stay in the processor's cache while the centres are compared."""
    d = cp.shape[2]
    near = np.empty((len(x), len(cp)), dtype=np.int64)
    dmin = np.empty((len(x), len(cp)))
    rows = np.vstack([x.T, np.ones(len(x))])
    norms = (x * x).sum(axis=1)[:, None]
    sizes = np.isfinite(sq).sum(axis=1)
    for k in np.unique(sizes):
        fits = np.flatnonzero(sizes == k)
        centres = np.concatenate([-2.0 * cp[fits, :k], sq[fits, :k, None]], axis=2).transpose(1, 0, 2).reshape(-1, d + 1)
        for sl in _chunks(len(x), len(centres), 400_000):
            dist = (centres @ rows[:, sl]).reshape(k, len(fits), -1)
            best, idx = dist[0], np.zeros(dist.shape[1:], dtype=np.int32)
            for c in range(1, k):
                np.maximum(idx, (dist[c] < best) * np.int32(c), out=idx)  # c only grows, so this sets it where nearer
                np.minimum(best, dist[c], out=best)
            near[sl, fits] = idx.T
            dmin[sl, fits] = np.maximum(best.T + norms[sl], 0.0)
    return near, dmin


def _by_space(fits: dict[int, Fit]) -> dict[str, list[int]]:
    groups: dict[str, list[int]] = {}
    for i, f in fits.items():
        groups.setdefault(f.space, []).append(i)
    return groups


def _seed_pass(data: DataFrame, spaces, id_col, fits: list[Fit], step: int) -> dict[int, list[float]]:
    """One D^2-sampling pass: for every fit still short of k centres, draw
    the next centre with probability proportional to the squared distance
    to its nearest chosen centre (uniform on the first pass), via an
    exponential race: the row with the smallest -ln(u) / w wins."""
    todo = {i: f for i, f in enumerate(fits) if len(f.centres) == step and step < f.k}
    if not todo:
        return {}
    groups = _by_space(todo)
    packed = {}
    for space, members in groups.items():
        dims = len(spaces[space])
        cps = _padded([np.array(todo[i].centres) for i in members], dims) if step > 0 else None
        packed[space] = (members, [todo[i].seed for i in members], cps)
    width = max(len(c) for c in spaces.values())

    def race(iterator):
        best: dict[int, tuple[float, int, np.ndarray]] = {}
        for ids, xs in _batches(iterator, spaces, id_col):
            for space, (members, seeds, cps) in packed.items():
                x = xs[space]
                if cps is None:
                    w = np.ones((len(ids), len(members)))
                else:
                    _, w = _nearest_all(x, *cps)
                    w[w <= 1e-12 * (x * x).sum(axis=1)[:, None]] = 0.0  # rounding of a row on a centre
                u = keyed_uniforms(ids, np.array(seeds), step)
                with np.errstate(divide="ignore"):
                    key = np.where(w > 0, -np.log(u) / np.where(w > 0, w, 1.0), np.inf)
                rows_best = key.argmin(axis=0)
                for col, i in enumerate(members):
                    j = int(rows_best[col])
                    cand = (float(key[j, col]), int(ids[j]), x[j])
                    if i not in best or (cand[0], cand[1]) < (best[i][0], best[i][1]):
                        best[i] = cand
        rows = [(i, k, rid, *list(p) + [0.0] * (width - len(p))) for i, (k, rid, p) in best.items()]
        yield pd.DataFrame(rows, columns=["fit", "key", "rid"] + [f"p{j}" for j in range(width)])

    schema = "fit int, key double, rid long, " + ", ".join(f"p{j} double" for j in range(width))
    parts = data.mapInPandas(race, schema)
    best = F.min(F.struct("key", "rid", *[f"p{j}" for j in range(width)]))
    # Where every row lies on a centre there is nothing left to draw.
    winners = parts.groupBy("fit").agg(best.alias("b")).where("b.key < double('infinity')").collect()
    out = {}
    for r in winners:
        dims = len(spaces[fits[r["fit"]].space])
        out[r["fit"]] = [r["b"][f"p{j}"] for j in range(dims)]
    return out


def _lloyd_pass(data: DataFrame, spaces, id_col, fits: dict[int, Fit]):
    """Per (fit, cluster): count, coordinate sums, sum of squared norms and
    the cost of the current assignment, from one scan of the rows."""
    groups = _by_space(fits)
    packed = {space: (members, _padded([np.array(fits[i].centres) for i in members], len(spaces[space])))
              for space, members in groups.items()}
    width = max(len(c) for c in spaces.values())

    def partials(iterator):
        acc: dict[str, np.ndarray] = {}
        for _, xs in _batches(iterator, spaces, id_col):
            for space, (members, (cp, sq)) in packed.items():
                x = xs[space]
                f, k, d = cp.shape
                near, dmin = _nearest_all(x, cp, sq)
                gid = (near + (np.arange(f) * k)[None, :]).ravel()
                block = np.zeros((f * k, width + 3))
                block[:, 0] = np.bincount(gid, minlength=f * k)
                for j in range(d):
                    block[:, 1 + j] = np.bincount(gid, weights=np.repeat(x[:, j], f), minlength=f * k)
                block[:, width + 1] = np.bincount(gid, weights=np.repeat((x * x).sum(axis=1), f), minlength=f * k)
                block[:, width + 2] = np.bincount(gid, weights=dmin.ravel(), minlength=f * k)
                acc[space] = acc[space] + block if space in acc else block
        rows = []
        for space, block in acc.items():
            members, (cp, _) = packed[space]
            k = cp.shape[1]
            for g in np.nonzero(block[:, 0])[0]:
                rows.append((members[g // k], int(g % k), *block[g].tolist()))
        yield pd.DataFrame(rows, columns=["fit", "cluster", "n"] + [f"s{j}" for j in range(width)] + ["q", "cost"])

    cols = ["n"] + [f"s{j}" for j in range(width)] + ["q", "cost"]
    schema = "fit int, cluster int, " + ", ".join(f"{c} double" for c in cols)
    sums = data.mapInPandas(partials, schema).groupBy("fit", "cluster").agg(*[F.sum(c).alias(c) for c in cols])
    out: dict[int, dict[int, dict]] = {}
    table = sums.toPandas()
    svals = table[[f"s{j}" for j in range(width)]].to_numpy()
    for row, fit, cluster, n, q, cost in zip(range(len(table)), table["fit"], table["cluster"], table["n"],
                                             table["q"], table["cost"]):
        dims = len(spaces[fits[int(fit)].space])
        out.setdefault(int(fit), {})[int(cluster)] = {
            "n": int(n), "s": svals[row, :dims].copy(), "q": float(q), "cost": float(cost)}
    return out


def _silhouette_pass(data: DataFrame, spaces, id_col, fits: dict[int, Fit], stats) -> dict[int, float]:
    """Sum of per-row silhouettes per fit, under squared Euclidean distance,
    from the fit's cluster sums (exact; no pairwise distances)."""
    usable = {i: f for i, f in fits.items() if len(stats.get(i, {})) >= 2}
    groups = _by_space(usable)
    packed = {}
    for space, members in groups.items():
        dims = len(spaces[space])
        k_max = max(usable[i].k for i in members)
        cp, sq = _padded([np.array(usable[i].centres) for i in members], dims)
        n = np.zeros((len(members), k_max))
        ssum = np.zeros((len(members), k_max, dims))
        q = np.zeros((len(members), k_max))
        for m, i in enumerate(members):
            for c, st in stats[i].items():
                n[m, c], ssum[m, c], q[m, c] = st["n"], st["s"], st["q"]
        packed[space] = (members, cp, sq, n, ssum, q)

    def partials(iterator):
        acc: dict[int, float] = {}
        for _, xs in _batches(iterator, spaces, id_col):
            for space, (members, cp, sq, n, ssum, q) in packed.items():
                x = xs[space]
                f, k, d = cp.shape
                near, _ = _nearest_all(x, cp, sq)
                flat = ssum.reshape(f * k, d).T
                for sl in _chunks(len(x), f * k):
                    xs_ = x[sl]
                    nr = near[sl]
                    total = (n.reshape(-1)[None, :] * (xs_ * xs_).sum(axis=1)[:, None]
                             - 2.0 * (xs_ @ flat) + q.reshape(-1)[None, :]).reshape(len(xs_), f, k)
                    total = np.maximum(total, 0.0)
                    own_n = np.take_along_axis(np.broadcast_to(n, (len(xs_), f, k)), nr[..., None], 2)[..., 0]
                    own_total = np.take_along_axis(total, nr[..., None], 2)[..., 0]
                    a = own_total / np.maximum(own_n - 1.0, 1.0)
                    with np.errstate(divide="ignore", invalid="ignore"):
                        mean_other = np.where(n[None, :, :] > 0, total / np.where(n > 0, n, 1.0)[None], np.inf)
                    np.put_along_axis(mean_other, nr[..., None], np.inf, axis=2)
                    b = mean_other.min(axis=2)
                    top = np.maximum(a, b)
                    sil = np.where(own_n <= 1, 0.0, np.where(top > 0, (b - a) / np.where(top > 0, top, 1.0), 0.0))
                    sums = sil.sum(axis=0)
                    for m, i in enumerate(members):
                        acc[i] = acc.get(i, 0.0) + float(sums[m])
        yield pd.DataFrame(list(acc.items()), columns=["fit", "total"])

    sums = data.mapInPandas(partials, "fit int, total double").groupBy("fit").agg(F.sum("total").alias("total"))
    return {r["fit"]: r["total"] for r in sums.collect()}


def _candidate_cost_pass(data: DataFrame, spaces, id_col, fits: dict[int, Fit], cands: dict[int, np.ndarray]):
    """Per fit: the sum over rows of the squared distance to the nearest
    candidate."""
    groups = _by_space(fits)
    packed = {space: (members, _padded([cands[i] for i in members], len(spaces[space])))
              for space, members in groups.items()}

    def partials(iterator):
        acc: dict[int, float] = {}
        for _, xs in _batches(iterator, spaces, id_col):
            for space, (members, (cp, sq)) in packed.items():
                _, dmin = _nearest_all(xs[space], cp, sq)
                for m, i in enumerate(members):
                    acc[i] = acc.get(i, 0.0) + float(dmin[:, m].sum())
        yield pd.DataFrame(list(acc.items()), columns=["fit", "cost"])

    sums = data.mapInPandas(partials, "fit int, cost double").groupBy("fit").agg(F.sum("cost").alias("cost"))
    return {r["fit"]: r["cost"] for r in sums.collect()}


def _oversample_pass(data: DataFrame, spaces, id_col, fits: dict[int, Fit], cands: dict[int, np.ndarray],
                     costs: dict[int, float], step: int, factor: float) -> dict[int, list[np.ndarray]]:
    """Sample every row independently with probability
    min(1, factor * k * d^2 / cost) per fit (the k-means|| oversampling)."""
    groups = _by_space(fits)
    packed = {}
    for space, members in groups.items():
        scale = np.array([factor * fits[i].k / costs[i] if costs.get(i) else 0.0 for i in members])
        packed[space] = (members, [fits[i].seed for i in members], scale,
                         _padded([cands[i] for i in members], len(spaces[space])))
    width = max(len(c) for c in spaces.values())

    def chosen(iterator):
        rows = []
        for ids, xs in _batches(iterator, spaces, id_col):
            for space, (members, seeds, scale, (cp, sq)) in packed.items():
                x = xs[space]
                _, dmin = _nearest_all(x, cp, sq)
                u = keyed_uniforms(ids, np.array(seeds), 1000 + step)
                hit = u < np.minimum(1.0, dmin * scale[None, :])
                for r, m in zip(*np.nonzero(hit)):
                    rows.append((members[m], int(ids[r]), *list(x[r]) + [0.0] * (width - x.shape[1])))
        yield pd.DataFrame(rows, columns=["fit", "rid"] + [f"p{j}" for j in range(width)])

    schema = "fit int, rid long, " + ", ".join(f"p{j} double" for j in range(width))
    table = data.mapInPandas(chosen, schema).toPandas()
    # A fixed candidate order (by row id) keeps the start independent of
    # partitioning and task order.
    table = table.sort_values(["fit", "rid"] + [f"p{j}" for j in range(width)], kind="mergesort")
    out: dict[int, list[np.ndarray]] = {}
    for fit, group in table.groupby("fit", sort=False):
        dims = len(spaces[fits[int(fit)].space])
        out[int(fit)] = list(group[[f"p{j}" for j in range(dims)]].to_numpy())
    return out


def _candidate_weights(data: DataFrame, spaces, id_col, fits: dict[int, Fit], cands: dict[int, np.ndarray]):
    """Per fit and candidate: the number of rows nearest to it."""
    groups = _by_space(fits)
    packed = {space: (members, _padded([cands[i] for i in members], len(spaces[space])))
              for space, members in groups.items()}

    def partials(iterator):
        acc: dict[str, np.ndarray] = {}
        for _, xs in _batches(iterator, spaces, id_col):
            for space, (members, (cp, sq)) in packed.items():
                f, k, _ = cp.shape
                near, _ = _nearest_all(xs[space], cp, sq)
                gid = (near + (np.arange(f) * k)[None, :]).ravel()
                counts = np.bincount(gid, minlength=f * k).astype(float)
                acc[space] = acc[space] + counts if space in acc else counts
        rows = []
        for space, counts in acc.items():
            members, (cp, _) = packed[space]
            k = cp.shape[1]
            for g in np.nonzero(counts)[0]:
                rows.append((members[g // k], int(g % k), float(counts[g])))
        yield pd.DataFrame(rows, columns=["fit", "cand", "w"])

    sums = data.mapInPandas(partials, "fit int, cand int, w double").groupBy("fit", "cand").agg(F.sum("w").alias("w"))
    out: dict[int, np.ndarray] = {i: np.zeros(len(c)) for i, c in cands.items()}
    for r in sums.collect():
        out[r["fit"]][r["cand"]] = r["w"]
    return out


def local_kmeans_pp(points: np.ndarray, weights: np.ndarray, k: int, seed: int, rounds: int = 30) -> np.ndarray:
    """Weighted k-means++ on a small candidate set, refined by weighted
    Lloyd rounds (the final step of a k-means|| start)."""
    rng = np.random.default_rng(seed & 0xFFFFFFFF)
    w = np.where(weights > 0, weights, 0.0)
    total = w.sum()
    first = rng.choice(len(points), p=w / total) if total > 0 else 0
    centres = [points[first]]
    d2 = ((points - centres[0]) ** 2).sum(axis=1)
    for _ in range(1, k):
        probs = w * d2
        idx = rng.choice(len(points), p=probs / probs.sum()) if probs.sum() > 0 else int(rng.integers(len(points)))
        centres.append(points[idx])
        d2 = np.minimum(d2, ((points - points[idx]) ** 2).sum(axis=1))
    c = np.array(centres, dtype=float)
    for _ in range(rounds):
        near = _dist2(points, c).argmin(axis=1)
        moved = False
        for j in range(k):
            m = (near == j) & (w > 0)
            if m.any():
                new = (points[m] * w[m, None]).sum(axis=0) / w[m].sum()
                moved = moved or not np.allclose(new, c[j])
                c[j] = new
        if not moved:
            break
    return c


def _parallel_start(data: DataFrame, spaces, id_col, fits: list[Fit], steps: int = 2, factor: float = 2.0) -> None:
    """k-means|| start for every fit without centres: a uniform first
    candidate, ``steps`` oversampling rounds, candidate weights, then a
    weighted k-means++ on the candidates. About 2 * steps + 2 scans in
    total, whatever k is (k-means++ needs k scans)."""
    todo = {i: f for i, f in enumerate(fits) if not f.centres}
    if not todo:
        return
    first = _seed_pass(data, spaces, id_col, fits, 0)
    cands = {i: np.array([first[i]]) for i in todo if i in first}
    todo = {i: f for i, f in todo.items() if i in cands}
    for step in range(steps):
        costs = _candidate_cost_pass(data, spaces, id_col, todo, cands)
        extra = _oversample_pass(data, spaces, id_col, todo, cands, costs, step, factor)
        for i, pts in extra.items():
            cands[i] = np.vstack([cands[i]] + [p[None, :] for p in pts])
    weights = _candidate_weights(data, spaces, id_col, todo, cands)
    for i, f in todo.items():
        pts = cands[i]
        if len(pts) <= f.k:
            chosen = [list(p) for p in pts]
        else:
            chosen = local_kmeans_pp(pts, weights[i], f.k, f.seed).tolist()
        f.centres = chosen


def _fill(data: DataFrame, spaces, id_col, fits: list[Fit]) -> None:
    """Give fits that lack centres further rows that lie on none of theirs.

    A fit keeps copies of its last centre only where there are fewer different
    rows than clusters.
    """
    for step in range(1, max(f.k for f in fits)):
        for i, p in _seed_pass(data, spaces, id_col, fits, step).items():
            fits[i].centres.append(p)
    for f in fits:
        f.centres += [list(f.centres[-1])] * (f.k - len(f.centres))


def _around_origin(data: DataFrame, spaces, id_col) -> tuple[DataFrame, dict[str, np.ndarray]]:
    """The rows less their column means, and those means by space.

    Distances come from squared norms, which would drown the differences of rows far from 0.
    """
    columns = sorted({c for cols in spaces.values() for c in cols})
    means = data.agg(*[F.avg(c).alias(c) for c in columns]).first()
    moved = data.select(id_col, *[(F.col(c) - F.lit(means[c] or 0.0)).alias(c) for c in columns])
    return moved, {space: np.array([means[c] or 0.0 for c in cols]) for space, cols in spaces.items()}


def fit_many(data: DataFrame, spaces: dict[str, list[str]], id_col: str, fits: list[Fit],
             max_iter: int = 20, tol: float = 1e-4, silhouette: bool = True,
             init: str = "k-means||") -> list[dict]:
    """Run every fit to completion; returns per fit its centres, cost, and
    (optionally) mean silhouette over the rows. ``data`` should be
    persisted by the caller: every round scans it once. All fits of one
    feature space share one matrix product per chunk of rows. A cluster that
    runs empty is begun again at a row away from all centres."""
    data, means = _around_origin(data, spaces, id_col)
    for f in fits:
        f.centres = [(np.array(c) - means[f.space]).tolist() for c in f.centres]
    if init == "k-means||":
        _parallel_start(data, spaces, id_col, fits)
    elif init == "k-means++":
        for step in range(max(f.k for f in fits)):
            for i, p in _seed_pass(data, spaces, id_col, fits, step).items():
                fits[i].centres.append(p)
    else:
        raise ValueError(f"unknown init {init!r}")
    for f in fits:
        f.centres = [list(c) for c in dict.fromkeys(map(tuple, f.centres))]
    if not all(f.centres for f in fits):  # no rows
        return [{"space": f.space, "k": f.k, "seed": f.seed, "centres": [[0.0] * len(spaces[f.space])] * f.k, "cost": 0.0,
                 "silhouette": None, "rounds": 0, "converged": True, "sizes": {}} for f in fits]
    _fill(data, spaces, id_col, fits)
    for _ in range(max_iter):
        active = {i: f for i, f in enumerate(fits) if not f.converged}
        if not active:
            break
        stats = _lloyd_pass(data, spaces, id_col, active)
        for i, f in active.items():
            old = np.array(f.centres)
            new = old.copy()
            for c, st in stats.get(i, {}).items():
                if st["n"] > 0:
                    new[c] = st["s"] / st["n"]
            moved = ((new - old) ** 2).sum(axis=1)
            f.centres = new.tolist()
            f.rounds += 1
            f.converged = bool((moved <= tol * tol).all())
        short = [f for i, f in active.items() if f.converged and len(stats.get(i, {})) < f.k]
        for i, f in active.items():
            if f in short:
                f.centres = [f.centres[c] for c in sorted(stats[i])]
        if short:
            _fill(data, spaces, id_col, short)
        for f in short:
            f.converged = len(set(map(tuple, f.centres))) < f.k
    everything = dict(enumerate(fits))
    final = _lloyd_pass(data, spaces, id_col, everything)
    n_rows = {i: sum(st["n"] for st in final.get(i, {}).values()) for i in everything}
    sil_totals = _silhouette_pass(data, spaces, id_col, everything, final) if silhouette else {}
    results = []
    for i, f in everything.items():
        cost = sum(st["cost"] for st in final.get(i, {}).values())
        sil = sil_totals[i] / n_rows[i] if i in sil_totals and n_rows[i] else None
        results.append({"space": f.space, "k": f.k, "seed": f.seed,
                        "centres": [(np.array(c) + means[f.space]).tolist() for c in f.centres], "cost": cost, "silhouette": sil, "rounds": f.rounds, "converged": f.converged,
                        "sizes": {c: st["n"] for c, st in final.get(i, {}).items()}})
    return results
