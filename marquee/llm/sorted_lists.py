"""Exact top-k inner products by reading sorted lists, without random access.

For each component the values of a block of candidates form a sorted list. A
query reads the lists of its positive weights from the top and those of its
negative weights from the bottom, all to the same depth. What it has read, with
the value that each list stands at for what it has not, bounds every
candidate's score from above; with the lists' last values, from below.
Candidates whose upper bound is less than the k-th best lower bound can't
qualify. Reading stops when few others are left; only their scores are
resolved in full.

Queries and candidates are cut into blocks of bounded size, and each pair of
blocks is one task's work. The best of each block are merged at the end.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_DEPTHS = (0.5, 0.75, 0.9, 1.0)
_FEW = 0.02


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; missing last components are 0."""
    if all(len(r) == width for r in rows):
        return np.stack(rows.to_numpy()).astype(np.int64).reshape(len(rows), width)
    found = np.zeros((len(rows), width), np.int64)
    for i, r in enumerate(rows):
        found[i, :len(r)] = r
    return found


def candidates_left(queries: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """For each query, which rows may be among its k best; all k are."""
    n, width = rows.shape
    order = np.argsort(rows, axis=0, kind="stable")
    ordered = np.take_along_axis(rows, order, axis=0)
    weights = np.hstack((np.maximum(queries, 0), np.minimum(queries, 0))).astype(np.float32)
    last = np.concatenate((ordered[0], ordered[-1])).astype(np.float32)
    values, read = np.zeros((n, 2 * width), np.float32), np.zeros((n, 2 * width), np.float32)
    left, open_queries = np.ones((len(queries), n), bool), np.arange(len(queries))
    # Bounds are sums in single precision; this is more than they can be off.
    slack = 1 + 2e-5 * np.abs(queries).sum(axis=1) * float(np.abs(rows).max(initial=0))
    done = 0
    for depth in _DEPTHS:
        upto = int(np.ceil(depth * n))
        for d in range(width):
            for column, part in ((d, slice(n - upto, n - done)), (width + d, slice(done, upto))):
                seen = order[part, d]
                values[seen, column], read[seen, column] = ordered[part, d], 1
        done = upto
        if upto == n:
            stands = last
        else:
            stands = np.concatenate((ordered[n - upto - 1], ordered[upto])).astype(np.float32)
        own = weights[open_queries]
        known = own @ values.T
        upper = known + (own * stands).sum(axis=1, keepdims=True) - (own * stands) @ read.T
        lower = known + (own * last).sum(axis=1, keepdims=True) - (own * last) @ read.T
        if n > k:
            least = np.partition(lower, n - k, axis=1)[:, n - k]
            left[open_queries] = upper >= (least - 2 * slack[open_queries])[:, None]
        open_queries = open_queries[left[open_queries].sum(axis=1) > max(4 * k, _FEW * n)]
        if not len(open_queries):
            break
    return left


def top_inner_products(queries: DataFrame, rows: DataFrame, id_col: str, vector_col: str, k: int,
                       block_queries: int = 1024, block_rows: int = 8192) -> DataFrame:
    """(query_id, rank, id, score) of the k rows with the largest inner product with each query.

    Vectors hold whole numbers, and scores fit 64 bits; the shorter of two vectors is
    filled up with zeros. Equal scores go to the smaller id. Rows with the
    query's own id take no part, nor do null ids or null vectors. A repeated
    query id counts once.
    """
    def dealt(df: DataFrame, block: int) -> tuple[DataFrame, int]:
        df = df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(F.col("id").isNotNull() & F.col("vector").isNotNull())
        return df, max(1, -(-df.count() // block))

    def blocks(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    # One more than k: the query itself may be among the best.
    wanted = k + 1
    queries, query_blocks = dealt(queries.dropDuplicates([id_col]), block_queries)
    rows, row_blocks = dealt(rows, block_rows)
    asked = queries.withColumn("q", F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int")).withColumn("r", blocks(row_blocks))
    held = rows.withColumn("r", F.pmod(F.xxhash64("id", "vector"), F.lit(row_blocks)).cast("int")).withColumn("q", blocks(query_blocks))

    def best(ask: pd.DataFrame, hold: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(ask) and len(hold):
            hold = hold.sort_values("id", kind="stable")
            width = int(max(ask["vector"].map(len).max(), hold["vector"].map(len).max()))
            a, h, ids = _matrix(ask["vector"], width), _matrix(hold["vector"], width), hold["id"].to_numpy()
            # A row may stand several times under the query's own id.
            repeats = int(hold["id"].value_counts().max()) - 1
            for query, own, left in zip(a, ask["id"], candidates_left(a, h, wanted + repeats), strict=True):
                at = np.flatnonzero(left & (ids != own))
                scores = h[at] @ query
                top = np.lexsort((ids[at], -scores))[:k]
                found.append(pd.DataFrame({"query_id": own, "id": ids[at][top], "score": scores[top]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []}).astype("int64")

    parts = asked.groupBy("q", "r").cogroup(held.groupBy("q", "r")).applyInPandas(best, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return parts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
