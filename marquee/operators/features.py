"""Feature preparation: frequency-ordered category indexes, encoding with
rejection of unencodable rows, and assembly into MLlib vectors.

Indexes are fitted on training rows only. The index table is computed with
one partial aggregate over the unpivoted (column, value) pairs, so a table
with many rows and few distinct codes shuffles only one row per code and map
task. The resulting labels (a few per column) seed an MLlib
``StringIndexerModel`` so scoring runs inside MLlib pipelines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def index_suffix(col: str) -> str:
    return f"{col}_index"


def category_index_table(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value, n, index): per column, codes numbered from 0 by
    count descending, ties by value in code-point order. Null values are not
    codes. Exact comparison: case and spaces matter."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in cols])
    counts = (df.select(F.explode(cells).alias("cell")).select("cell.*")
              .where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("value").asc())
    return counts.withColumn("index", (F.row_number().over(w) - 1).cast("int"))


def fit_category_indexer(index_table: DataFrame, cols: Sequence[str],
                         handle_invalid: str = "keep") -> StringIndexerModel:
    """An MLlib indexer whose label order is the index table's.

    The table has one row per distinct code, a size bounded by the number of
    codes rather than the number of rows.
    """
    by_col: dict[str, list[tuple[int, str]]] = {c: [] for c in cols}
    for r in index_table.select("column_name", "value", "index").collect():
        by_col[r["column_name"]].append((r["index"], r["value"]))
    labels = [[v for _, v in sorted(by_col[c])] for c in cols]
    model = StringIndexerModel.from_arrays_of_labels(
        labels, inputCols=list(cols), outputCols=[index_suffix(c) for c in cols],
        handleInvalid=handle_invalid)
    return model


def indexer_labels(indexer: StringIndexerModel) -> list[list[str]]:
    """Each column's codes in index order (MLlib pads shorter columns with
    nulls; nulls are never codes)."""
    return [[v for v in lbls if v is not None] for lbls in indexer.labelsArray]


def encodable_flag(indexer: StringIndexerModel, cols: Sequence[str]):
    """True when every column is non-null and its value is a known code
    (exact match). The known codes are a short literal list per column."""
    ok = F.lit(True)
    for c, labels in zip(cols, indexer_labels(indexer)):
        ok = ok & F.col(c).isNotNull() & F.col(c).isin(labels)
    return ok


def encode_or_reject(df: DataFrame, indexer: StringIndexerModel,
                     cols: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(encoded, rejected). Encoded rows carry ``<col>_index`` doubles whose
    metadata lists exactly the fitted codes (so tree learners see the true
    category counts); rejected rows have a null or unknown code."""
    flagged = df.withColumn("_encodable", encodable_flag(indexer, cols))
    strict = indexer.copy()
    strict.setHandleInvalid("error")
    encoded = strict.transform(flagged.where(F.col("_encodable")).drop("_encodable"))
    # The indexer pads shorter code lists with nulls, and Spark can't write a column whose metadata hold a null.
    encoded = encoded.withColumns({index_suffix(c): F.col(index_suffix(c)).alias(index_suffix(c), metadata={
        "ml_attr": {"name": index_suffix(c), "type": "nominal", "vals": codes}}) for c, codes in zip(cols, indexer_labels(indexer))})
    rejected = flagged.where(~F.col("_encodable")).drop("_encodable")
    return encoded, rejected


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Pack numeric columns into a vector in the given order. Nulls raise."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error").transform(df)
