"""From raw documents to packed training sequences.

Stages, each reading what the one before it wrote: keep documents in a known
language, keep those of good quality, keep one of each class of near copies,
and pack the rest into sequences. Run it with ``run(spark, tables)``, where
``tables`` is the folder with ``documents.parquet`` and ``labels.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import language_id, packing, piece_dropout, quality, shingle_join
from marquee.llm.components import write_table
from marquee.sources.tables import read_table

#: A document stays if its quality score is at least this.
LEAST_QUALITY = 0.5


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without letters and those unlike every known language."""
    model = language_id.fit_language_model(docs)
    return docs.where(language_id.detect_language(F.col("text"), model)["accepted"])


def good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that resemble those labelled as bad."""
    model = quality.fit_quality_model(docs, read_table(spark, tables, "labels"))
    return docs.where(quality.quality_score(F.col("text"), model) >= LEAST_QUALITY)


def one_of_each_class(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near copies."""
    classes = shingle_join.similar_text_classes(docs)
    copies = classes.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the documents, their subword pieces and an end mark, into sequences."""
    return packing.pack_documents(docs, piece_dropout.count_pieces(F.col("text"), piece_dropout.default_model_path()) + 1)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near copies", one_of_each_class),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
