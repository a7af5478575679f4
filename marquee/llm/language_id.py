"""Language identification by the nearest of several centroids per language.

A text becomes a vector of its character trigrams: counts under a square
root, times the trigram's inverse document frequency, scaled to length one.
Each language has several centroids, the means of clusters of its labelled
texts. A text gets the language of the centroid with the largest cosine; a
text much further from that centroid than nearly all of the language's own
texts, judged by centroids that they didn't shape, is rejected.

The model is fitted on at most ``rows_per_language`` labelled texts of each
language, chosen by a hash of their id. Whole texts are used throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.components import write_table
from marquee.llm.words import text_bytes

UNKNOWN = "und"
DIMENSIONS = 4096
_PIECE = 1 << 20
_ROWS = 256


def _letter_classes() -> np.ndarray:
    """a-z without case and every non-ASCII byte count; the rest is one gap."""
    classes = np.zeros(256, np.uint32)
    for code in range(26):
        classes[ord("a") + code] = classes[ord("A") + code] = code + 1
    classes[128:] = np.arange(27, 155)
    return classes


_CLASSES = _letter_classes()


def trigram_counts(text: np.ndarray) -> np.ndarray:
    """How often each hashed trigram of letters occurs in the bytes of a text."""
    counts = np.zeros(DIMENSIONS, np.int64)
    for low in range(0, len(text), _PIECE):
        letters = _CLASSES[text[max(0, low - 2):low + _PIECE]]
        padded = np.concatenate(([0] * (2 if low == 0 else 0), letters, [0] * (low + _PIECE >= len(text)))).astype(np.uint32)
        codes = (padded[:-2] * np.uint32(155) + padded[1:-1]) * np.uint32(155) + padded[2:]
        codes = codes[codes > 0]
        counts += np.bincount((codes * np.uint32(2654435761)) >> np.uint32(20), minlength=DIMENSIONS)
    return counts


def _vectors(data: np.ndarray, at: np.ndarray, low: int, high: int) -> np.ndarray:
    return np.sqrt(np.stack([trigram_counts(data[at[i]:at[i + 1]]) for i in range(low, high)]).astype(np.float32))


def _scaled(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


class LanguageModel(NamedTuple):
    """Centroids of all languages; small, whatever the corpus."""

    languages: list[str]  #: of each centroid
    centroids: np.ndarray  #: one row for each, of length one
    idf: np.ndarray
    floor: np.ndarray  #: smallest accepted cosine of each centroid's language


def _clusters(rows: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means from evenly spaced starting rows."""
    centres = rows[np.linspace(0, len(rows) - 1, min(k, len(rows))).astype(int)]
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        centres = np.stack([rows[nearest == c].mean(axis=0) if (nearest == c).any() else centres[c]
                            for c in range(len(centres))])
        centres = _scaled(centres)
    return centres


def _own_cosines(rows: np.ndarray, k: int) -> np.ndarray:
    """Cosines of a language's texts with centroids of its other texts."""
    halves = rows[::2], rows[1::2]
    return np.concatenate([(own @ _clusters(other, k).T).max(axis=1) for own, other in (halves, halves[::-1])] if len(rows) > 1 else [[0.0]])


def fit_language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       language_col: str = "lang", rows_per_language: int = 400,
                       centroids_per_language: int = 4, slack: float = 0.33,
                       max_languages: int = 500) -> LanguageModel:
    """Learn centroids from labelled texts.

    Rows with a null text or language are left out. Texts are chosen per
    language by the smallest hash of their id, so the choice doesn't depend on
    partitioning. A text is rejected below ``slack`` times the cosine that all but one in a
    hundred texts of the language reach with centroids of the others. Without labelled
    texts the model knows no language and rejects every text. More than
    ``max_languages`` languages raise ValueError.
    """
    chosen = (labelled.select(F.col(id_col).alias("id"), F.col(language_col).alias("language"))
              .where(F.col("language").isNotNull() & F.col("id").isNotNull())
              .withColumn("deal", F.pmod(F.xxhash64("id"), F.lit(256))))
    for by in (["language", "deal"], ["language"]):  # many tasks choose first, however many texts one language has
        place = F.row_number().over(Window.partitionBy(*by).orderBy(F.xxhash64("id"), "id"))
        chosen = chosen.withColumn("place", place).where(F.col("place") <= rows_per_language).drop("place")
    chosen = chosen.drop("deal")
    texts = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("text").isNotNull())

    @F.arrow_udf("array<float>")
    def vector(texts: pa.Array) -> pa.Array:
        data, at = text_bytes(texts)
        rows = [_vectors(data, at, i, i + 1)[0] for i in range(len(texts))]
        return pa.array(rows, pa.list_(pa.float32()))

    # At most rows_per_language ids for each language: bounded, so they are sent to the texts.
    rows = write_table(texts.join(F.broadcast(chosen), "id").select("id", "language", vector("text").alias("vector")), "language-vectors")

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(DIMENSIONS + 1, np.int64)  # the last one counts the texts
        for batch in batches:
            total[:-1] += (batch.column(0).flatten().to_numpy().reshape(-1, DIMENSIONS) > 0).sum(axis=0)
            total[-1] += len(batch)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(DIMENSIONS + 1)), pa.array(total)], ["trigram", "texts"])

    held = np.zeros(DIMENSIONS + 1)
    for trigram, n in rows.select("vector").mapInArrow(holders, "trigram long, texts long").groupBy("trigram").agg(F.sum("texts")).collect():
        held[trigram] = n
    idf = (np.log((1 + held[-1]) / (1 + held[:-1])) + 1).astype(np.float32)

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        own = _scaled(np.stack(group.sort_values("id")["vector"]) * idf)
        floor = slack * float(np.quantile(_own_cosines(own, centroids_per_language), 0.01))
        return pd.DataFrame({"language": group["language"].iloc[0], "centroid": list(_clusters(own, centroids_per_language)), "floor": floor})

    # Each language is learned in a task of its own; only its few centroids reach the driver.
    if (known := rows.select("language").distinct().count()) > max_languages:
        raise ValueError(f"{known} languages are labelled; at most {max_languages} can be learned")
    found = rows.groupBy("language").applyInPandas(learn, "language string, centroid array<float>, floor double").collect()
    if not found:
        return LanguageModel([UNKNOWN], np.zeros((1, DIMENSIONS), np.float32), np.ones(DIMENSIONS, np.float32), np.ones(1))
    found.sort(key=lambda row: row["language"])
    return LanguageModel([row["language"] for row in found], np.array([row["centroid"] for row in found], np.float32), idf,
                         np.array([row["floor"] for row in found]))


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def detect_language(text: Column, model: LanguageModel) -> Column:
    """A struct of ``language``, ``score`` (cosine, 0 to 1) and ``accepted``.

    A text that is null or has no letter gets ``und``, score 0, and is not
    accepted. Any other text gets the nearest centroid's language, with
    ``accepted`` false when it lies beyond that language's rejection limit.
    Equal cosines go to the language that sorts first.
    """
    weights = (model.centroids * model.idf).T.astype(np.float32)
    owners = np.array(model.languages, dtype=object)

    @F.arrow_udf("struct<language: string, score: double, accepted: boolean>")
    def detect(texts: pa.Array) -> pa.Array:
        data, at = text_bytes(texts)
        languages, scores, accepted = [], [], []
        for low in range(0, len(texts), _ROWS):
            high = min(low + _ROWS, len(texts))
            rows = _vectors(data, at, low, high)
            cosines = rows @ weights / np.maximum(np.linalg.norm(rows * model.idf, axis=1, keepdims=True), 1e-12)
            best = cosines.argmax(axis=1)
            top = cosines[np.arange(len(rows)), best]
            for i in range(high - low):
                found = _has_letter(texts[low + i].as_py())
                languages.append(owners[best[i]] if found else UNKNOWN)
                scores.append(min(1.0, max(0.0, float(top[i]))) if found else 0.0)
                accepted.append(bool(found and top[i] >= model.floor[best[i]]))
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
            ["language", "score", "accepted"])

    return detect(text)
