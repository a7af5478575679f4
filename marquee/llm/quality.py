"""Text quality by a linear classifier on Naive Bayes features.

A text is described by which n-grams it holds: hashed character trigrams
with their case and punctuation, and words that follow themselves. Each
indicator is scaled by the log ratio of its rates in good and bad texts; a
linear hinge-loss model is then fitted on the scaled indicators by dual
coordinate descent, with both classes weighted alike. A logistic curve turns
its margin into a score from 0 to 1.

The model is fitted on at most ``max_rows`` labelled texts, chosen by a hash
of their id; whole texts are used for fitting and scoring.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import words

TRIGRAMS = 1 << 14
#: After the trigrams: the same word twice, three and five times in a row, and a constant.
DIMENSIONS = TRIGRAMS + 8
_RUNS = (2, 3, 5)
_CONSTANT = TRIGRAMS + len(_RUNS)
_PIECE = 1 << 20


def _indicators(texts: pa.Array):
    """For each text a flag for each n-gram, set if the text holds it."""
    found = words(texts)
    same = np.concatenate((found.hashes[1:] == found.hashes[:-1], [False])) if len(found.hashes) else np.zeros(0, bool)
    starts, at = found.first, found.at
    for i in range(len(texts)):
        held = np.zeros(DIMENSIONS, bool)
        held[_CONSTANT] = True
        for low in range(at[i], at[i + 1], _PIECE):
            piece = found.data[low:min(low + _PIECE + 2, at[i + 1])].astype(np.uint32)
            codes = (piece[:-2] << np.uint32(16)) | (piece[1:-1] << np.uint32(8)) | piece[2:]
            held[(codes * np.uint32(2654435761)) >> np.uint32(18)] = True
        repeats = same[starts[i]:max(starts[i], starts[i + 1] - 1)]
        if repeats.any():
            gaps = np.flatnonzero(np.concatenate(([True], ~repeats, [True])))
            longest = int(np.diff(gaps).max())  # words in the longest run of one word
            for k, run in enumerate(_RUNS):
                held[TRIGRAMS + k] = longest >= run
        yield held


class QualityModel(NamedTuple):
    """A weight for each n-gram, and the curve from margin to score."""

    weights: np.ndarray
    slope: float
    shift: float


def _hinge_by_dual_descent(rows: list[np.ndarray], scale: np.ndarray, y: np.ndarray, cost: np.ndarray,
                           rounds: int) -> np.ndarray:
    """Minimise |w|^2 / 2 + sum cost * max(0, 1 - y w.x) over one dual variable at a time."""
    w, alpha = np.zeros(len(scale)), np.zeros(len(rows))
    squares = np.array([(scale[r] ** 2).sum() for r in rows])
    random = np.random.default_rng(7)
    for _ in range(rounds):
        for i in random.permutation(len(rows)):
            if squares[i] > 0:
                held = rows[i]
                values = scale[held]
                gradient = y[i] * (w[held] @ values) - 1
                new = min(max(alpha[i] - gradient / squares[i], 0.0), cost[i])
                if new != alpha[i]:
                    w[held] += (new - alpha[i]) * y[i] * values
                    alpha[i] = new
    return w * scale


def _logistic(margin: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits the labels best."""
    n_good, n_bad = (y > 0).sum(), (y < 0).sum()
    target = np.where(y > 0, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    x, beta = np.column_stack((margin, np.ones(len(margin)))), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (target - p) - 1e-6 * beta)
        beta = beta + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-9:
            break
    return float(beta[0]), float(beta[1])


def fit_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      label_col: str = "quality", max_rows: int = 6000, cost: float = 0.1,
                      rounds: int = 20) -> QualityModel:
    """Learn from the labelled texts (label 1 is good, 0 is bad).

    Rows with another or no label, or a null text, are left out. The bounded
    choice of rows is made by the smallest hash of their id, so it doesn't
    depend on partitioning. If only one class has rows, every text scores as
    that class; without labelled texts every score is 0.5.
    """
    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .where(F.col("label").isin(0, 1)).orderBy(F.xxhash64("id"), "id", "label").limit(max_rows))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("text").isNotNull())

    @F.arrow_udf("binary")
    def held(texts: pa.Array) -> pa.Array:
        return pa.array([np.packbits(x).tobytes() for x in _indicators(texts)], pa.binary())

    # At most max_rows labels: bounded, so they are sent to the texts.
    table = texts.join(F.broadcast(chosen), "id").select("id", "label", held("text").alias("held")).toArrow()
    table = table.sort_by([("id", "ascending"), ("label", "ascending")])
    y = np.where(np.array(table["label"].to_pylist(), int) > 0, 1.0, -1.0)
    if not (y > 0).any() or not (y < 0).any():
        return QualityModel(np.zeros(DIMENSIONS), 0.0, 30.0 * (y[0] if len(y) else 0.0))
    rows = [np.flatnonzero(np.unpackbits(np.frombuffer(b.as_buffer(), np.uint8))).astype(np.int32)
            for b in table["held"].combine_chunks()]
    good, bad = np.ones(DIMENSIONS), np.ones(DIMENSIONS)
    for held, label in zip(rows, y, strict=True):
        (good if label > 0 else bad)[held] += 1
    ratio = np.log(good / (2 + (y > 0).sum())) - np.log(bad / (2 + (y < 0).sum()))
    ratio[_CONSTANT] = 1.0
    balanced = np.where(y > 0, 0.5 / (y > 0).mean(), 0.5 / (y < 0).mean()) * cost
    weights = _hinge_by_dual_descent(rows, ratio, y, balanced, rounds)
    slope, shift = _logistic(np.array([weights[r].sum() for r in rows]), y)
    return QualityModel(weights, slope, shift)


def quality_score(text: Column, model: QualityModel) -> Column:
    """How likely a whole text is good, from 0 to 1; a null text counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        margins = np.array([model.weights @ held for held in _indicators(texts)])
        return pa.array(1 / (1 + np.exp(-np.clip(model.slope * margins + model.shift, -30, 30))), pa.float64())

    return score(text)
