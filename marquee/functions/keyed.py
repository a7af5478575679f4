"""Keyed uniform numbers: reproducible randomness that follows a row's id.

``rand(seed)`` depends on partitioning, so a sample drawn with it changes when
the data is re-partitioned or a task is retried on another layout. A keyed
uniform is a pure function of (seed, id): the first 8 hex digits of
``md5('<seed>:<id>')`` read as an unsigned integer and divided by 2^32. Rows
sharing an id (exact repeats) always land on the same side of a split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def keyed_uniform(id_col: str | Column, seed: int = 12345) -> Column:
    """A double in [0, 1) computed from the seed and the id's decimal text."""
    ident = F.col(id_col) if isinstance(id_col, str) else id_col
    digest = F.md5(F.concat(F.lit(f"{seed}:"), ident.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(TWO_POW_32)


def keyed_fold(id_col: str | Column, folds: int, seed: int) -> Column:
    """Fold number 0..folds-1 from a keyed uniform; repeats share a fold."""
    return F.floor(keyed_uniform(id_col, seed) * F.lit(folds)).cast("int")
