"""Distance expressions over fixed-width numeric columns.

Distances are unrolled into plain arithmetic on named columns rather than
higher-order array functions, so they compile into whole-stage code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def squared_distance(cols: Sequence[str | Column], centre: Sequence[float | Column]) -> Column:
    """Sum over dimensions of (x_i - c_i)^2."""
    terms = []
    for c, v in zip(cols, centre):
        x = F.col(c) if isinstance(c, str) else c
        diff = x - (v if isinstance(v, Column) else F.lit(float(v)))
        terms.append(diff * diff)
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def double_literal(v: float) -> str:
    """A SQL double literal that parses back to exactly ``v``."""
    v = float(v)
    if v != v:
        return "CAST('NaN' AS DOUBLE)"
    if v in (float("inf"), float("-inf")):
        return f"CAST('{'-' if v < 0 else ''}Infinity' AS DOUBLE)"
    return f"({v!r}D)"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def nearest_centre(cols: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """Struct (dist2, cluster) of the nearest centre; the lowest index wins ties.

    ``least`` over structs compares the distance first and the index second,
    so equal distances resolve to the smaller cluster number. The expression
    is generated as SQL text and parsed once, which keeps building it cheap
    for many centres and dimensions.
    """
    names = [_quote(c) for c in cols]
    candidates = []
    for i, centre in enumerate(centres):
        terms = [f"({x} - {double_literal(v)}) * ({x} - {double_literal(v)})" for x, v in zip(names, centre)]
        candidates.append(f"named_struct('dist2', {' + '.join(terms)}, 'cluster', {i})")
    if len(candidates) == 1:
        return F.expr(candidates[0])
    return F.expr("least(" + ", ".join(candidates) + ")")


def array_columns(array_col: str, width: int, prefix: str = "x") -> list[Column]:
    """Split a fixed-width array column into ``prefix0..prefix{width-1}``."""
    return [F.col(array_col)[i].cast("double").alias(f"{prefix}{i}") for i in range(width)]
