"""Packing of tokenised documents into training sequences of several lengths.

Documents are dealt into groups of bounded size by a hash of their id, and
each group is packed by best fit, longest piece first: a piece goes into the
open bin that it fills most closely. When none has room, the bin size is
opened that costs least for each token it can still expect to hold. At the
end each bin shrinks to the smallest permitted length that holds its
contents. Only ids and lengths are shuffled.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPACITIES = (2048, 4096, 8192, 16384)


def best_fit(lengths: np.ndarray, capacities: Sequence[int], overhead: float) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Pack lengths (longest first, none above the largest capacity).

    Returns each piece's bin, its offset there, and each bin's final length. A
    sequence of length c costs ``overhead + c``.
    """
    capacities = sorted(capacities)
    after = np.concatenate((np.cumsum(lengths[::-1])[::-1], [0]))  # tokens from each piece on
    shortest_first = -lengths
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    filled: list[int] = []
    room: dict[int, list[int]] = {}  # open bins by the room left in them
    rooms: list[int] = []
    for i, length in enumerate(lengths.tolist()):
        k = bisect_left(rooms, length)
        if k < len(rooms):
            gap = rooms[k]
            number = room[gap].pop()
            if not room[gap]:
                del room[gap], rooms[k]
        else:
            best = None
            for capacity in capacities[bisect_left(capacities, length):]:
                fits = max(i + 1, int(np.searchsorted(shortest_first, length - capacity)))
                expected = length + min(capacity - length, int(after[fits]))
                cost = (overhead + capacity) / expected
                if best is None or cost < best[0]:
                    best = cost, capacity
            number, gap = len(filled), best[1]
            filled.append(0)
        bins[i], offsets[i] = number, filled[number]
        filled[number] += length
        left = gap - length
        if left:
            if left not in room:
                insort(rooms, left)
                room[left] = []
            room[left].append(number)
    return bins, offsets, [capacities[bisect_left(capacities, n)] for n in filled]


def pack_documents(docs: DataFrame, length: Column, id_col: str = "doc_id", capacities: Sequence[int] = CAPACITIES,
                   overhead: float = 64.0, group_rows: int = 50_000) -> DataFrame:
    """Assign every token of every document to a place in a training sequence.

    ``length`` is a document's number of tokens. A document longer than the
    largest capacity is cut into pieces of that capacity and a rest. One row
    for each piece: the id, ``piece`` (from 0), ``piece_start`` and
    ``piece_length`` in tokens, ``bin_id``, ``bin_offset``, ``bin_length`` (a
    permitted length) and ``bin_used``.

    Documents without tokens (length null or not positive) keep a row, with
    ``piece_length`` 0 and no bin. Repeated ids are packed row by row. Other
    columns of ``docs`` are ignored. Groups have about ``group_rows`` pieces.
    """
    largest = max(capacities)
    rows = docs.select(F.col(id_col).alias("id"), F.greatest(F.coalesce(length.cast("long"), F.lit(0)), F.lit(0)).alias("n"))
    pieces = (rows.select("id", "n", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("n") / largest) - 1, F.lit(0)).cast("int"))).alias("piece"))
              .select("id", "piece", (F.col("piece").cast("long") * largest).alias("start"), "n")
              .withColumn("size", F.least(F.col("n") - F.col("start"), F.lit(largest))))
    total = docs.select(F.count(F.lit(1)).alias("n")).first().n
    groups = max(1, -(-total // group_rows))
    # The piece counts too: pieces of one endless document, or of one repeated id, spread over all groups.
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("id", "start", "n"), F.lit(groups)))

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["size", "id", "piece"], ascending=[False, True, True], kind="stable")
        lengths = part["size"].to_numpy()
        held = int((lengths > 0).sum())
        bins, offsets, sizes = best_fit(lengths[:held], capacities, overhead)
        used = np.bincount(bins, weights=lengths[:held], minlength=len(sizes)).astype(np.int64)
        blank = [None] * (len(part) - held)
        number = int(part["part"].iloc[0])
        return pd.DataFrame({
            "id": part["id"].to_numpy(), "piece": part["piece"].to_numpy(), "piece_start": part["start"].to_numpy(),
            "piece_length": lengths, "bin_id": pd.array([*(number << 32 | bins).tolist(), *blank], "Int64"),
            "bin_offset": pd.array([*offsets.tolist(), *blank], "Int64"),
            "bin_length": pd.array([*np.array(sizes, np.int64)[bins].tolist(), *blank], "Int64"),
            "bin_used": pd.array([*used[bins].tolist(), *blank], "Int64")})

    packed = dealt.select("part", "id", "piece", "start", "size").groupBy("part").applyInPandas(
        pack, f"id {rows.schema['id'].dataType.simpleString()}, piece int, piece_start long, piece_length long, "
              "bin_id long, bin_offset long, bin_length long, bin_used long")
    return packed.withColumnRenamed("id", id_col)
