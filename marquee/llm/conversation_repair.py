"""Repair of conversations at the least cost.

A conversation should have an optional system turn, then user and assistant turns
in pairs. Turns are kept, given the other role, deleted or inserted so that they
do. Which edits are cheapest follows from the costs of all later turns, so costs
are computed backwards and edits are read off forwards. Vectors of costs, one for
each state of a conversation, are stored at checkpoints only; the turns between
two of them are computed again on the way forward.

All turns are dealt in order over the cluster and cut into blocks, and each turn
is reduced to one letter. A conversation that lies in several blocks, however
long it is, is computed block by block, with a checkpoint at the end of each one.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.components import write_table

KEEP, CHANGE_ROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
#: A block has so many turns at most, as a power of two.
BLOCK_BITS = 13

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
_SPOKEN = (2, 2, 3, 2)  # the state after the user or assistant turn that may follow
_NAMES = "uuau"
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_AT_END = (0, 2 * INSERT, INSERT, 0)
_FAR = 10**15
# A turn's letter is its role's: s, u, a, or x for all others. Capitals stand for texts that are cut off,
# and digits in the same order for turns that have to go.
_ROLES = "suax"
_LETTERS = _ROLES + _ROLES.upper() + "0123"


def _ways(letter: str, state: int, after: tuple[int, ...]) -> list[tuple[int, str, int]]:
    """(cost, step, next state) for each way to treat a turn, in the order of preference."""
    ways = [(DELETE + after[state], "D", state)]
    if not letter.isdigit():
        more = CUT_OFF if letter.isupper() else 0
        if (kept := _NEXT.get((state, letter.lower()))) is not None:
            ways.append((KEEP + more + after[kept], "K", kept))
        ways.append((CHANGE_ROLE + more + after[_SPOKEN[state]], _NAMES[state].upper(), _SPOKEN[state]))
    return ways


@cache
def _costs_before(letter: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """The least cost from each state before a turn, given those after it."""
    own = [min(_ways(letter, state, after))[0] for state in range(4)]
    one = [min(own[s], INSERT + own[_SPOKEN[s]]) for s in range(4)]
    return tuple(min(own[s], INSERT + one[_SPOKEN[s]]) for s in range(4))


def _level(costs: tuple[int, ...]) -> tuple[int, ...]:
    """Costs less the smallest one. Only differences decide, and they are so few that all results fit a cache."""
    least = min(costs)
    return tuple(c - least for c in costs)


@cache
def _treat(letter: str, state: int, after: tuple[int, ...]) -> tuple[str, int, int]:
    """(step, cost, next state) of a turn on the cheapest way on, the first in the alphabet of equal ones."""
    here, step, total = _costs_before(letter, after), "", 0
    while True:
        ways = {way: to for cost, way, to in _ways(letter, state, after) if cost == here[state]}
        if "D" not in ways and here[state] == INSERT + here[_SPOKEN[state]]:
            step, total, state = step + _NAMES[state], total + INSERT, _SPOKEN[state]
            continue
        way = min(ways, key="DKUA".index)
        return step + way, total + here[state] - after[ways[way]], ways[way]


def edit_turns(letters: str, state: int = 0, after: tuple[int, ...] = _AT_END) -> tuple[str, int, int]:
    """(steps, cost, state at the end) of the cheapest edits, the first in the alphabet of equal ones.

    Steps are parted by spaces, one for each turn: ``u`` and ``a`` for turns inserted
    before it, then ``D`` (deleted), ``K`` (kept), ``U`` or ``A`` (given that role).
    """
    width = math.isqrt(len(letters)) + 1
    checkpoints, after = [], _level(after)
    for i in range(len(letters), 0, -1):
        if i == len(letters) or i % width == 0:
            checkpoints.append(after)
        after = _level(_costs_before(letters[i - 1], after))
    steps, total = [], 0
    for i in range(0, len(letters), width):
        stretch = letters[i:i + width]
        costs = [checkpoints.pop()]
        for letter in reversed(stretch[1:]):
            costs.append(_level(_costs_before(letter, costs[-1])))
        for letter in stretch:
            step, cost, state = _treat(letter, state, costs.pop())
            steps.append(step)
            total += cost
    return " ".join(steps), total, state


def _close(steps: str, state: int) -> str:
    """Steps with the turns that a conversation lacks at its end."""
    return steps + {1: "ua", 2: "a"}.get(state, "")


def _transfer(letters: str) -> list[int]:
    """The least cost from each state before some turns to each state after them, row by row."""
    columns = []
    for end in range(4):
        after = tuple(0 if s == end else _FAR for s in range(4))
        for letter in reversed(letters):
            after = _costs_before(letter, after)
        columns.append(after)
    return [columns[end][start] for start in range(4) for end in range(4)]


def _later_costs(blocks: pd.DataFrame) -> pd.DataFrame:
    """The costs at the end of each block of one conversation, from the last block back."""
    blocks = blocks.sort_values("first_place", ascending=False)
    after, found = np.array(_AT_END), []
    for transfer in blocks["transfer"]:
        found.append(after.tolist())
        after = (np.reshape(transfer, (4, 4)) + after).min(axis=1)
    return pd.DataFrame({"first_place": blocks["first_place"], "after": found})


def _start_states(blocks: pd.DataFrame) -> pd.DataFrame:
    """The state at the start of each block of one conversation."""
    blocks = blocks.sort_values("first_place")
    state, found = 0, []
    for ends in blocks["ends"]:
        found.append(state)
        state = int(ends[state])
    return pd.DataFrame({"first_place": blocks["first_place"], "start": found})


def _cut_conversations(blocks: DataFrame) -> DataFrame:
    """``first_place``, ``after`` and ``start`` of the blocks of conversations that lie in several."""
    transfer = F.pandas_udf(lambda letters: letters.map(_transfer), "array<long>")
    ends = F.pandas_udf(lambda letters, after: pd.Series(
        [[edit_turns(x, s, tuple(map(int, y)))[2] for s in range(4)] for x, y in zip(letters, after, strict=True)]), "array<int>")
    cut = blocks.where("n_blocks > 1").select("conversation", "first_place", "letters")
    after = write_table(cut.select("conversation", "first_place", transfer("letters").alias("transfer"))
                        .groupBy("conversation").applyInPandas(_later_costs, "first_place long, after array<long>"), "later-costs")
    start = (cut.join(after, "first_place").select("conversation", "first_place", ends("letters", "after").alias("ends"))
             .groupBy("conversation").applyInPandas(_start_states, "first_place long, start int"))
    return after.join(start, "first_place")


def _place_turns(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """All turns in order, with a ``place`` that grows along it and is consecutive within a block.

    Turns of one conversation may go to several tasks, also those with the same turn number.
    """
    space = F.lit(" ")
    rows = turns.select(F.col(conv_col).alias("conversation"), F.col(turn_col).alias("turn"),
                        F.coalesce(role_col, space).alias("role"), F.coalesce(text_col, space).alias("text"))
    rows = rows.withColumns({"start": F.substring("text", 1, 100), "rest": F.xxhash64("text"), "row": F.monotonically_increasing_id()})
    order = ["conversation", "turn", "role", "start", "rest", "row"]
    return write_table(rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("start", "rest", "row")
                       .withColumn("place", F.monotonically_increasing_id()), "turns")


def _legal_pairs(letters: Column) -> Column:
    return sum((F.length(letters) - F.length(F.replace(letters, F.lit(pair), F.lit("")))) / 2 for pair in ("su", "ua", "au")).cast("long")


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Find the faults of conversations and mend them: (report, repaired turns).

    Turns count in the order of ``turn_col``, null first, equal ones by role and text.
    A null role or text counts as one space; other columns are ignored. Blank texts
    and repetitions of an earlier turn have to go; a text that doesn't end with a
    full stop, question or exclamation mark is cut off, and keeping it has a cost.

    The report has a row for each conversation: ``gaps`` in its turn numbers, the
    turns that are ``blank``, ``duplicate`` and ``truncated`` (each turn has its first
    fault only), ``illegal`` neighbours, the ``cost`` of its repair, and ``audit``, the
    initials of its edits (Delete, Insert, Keep, Rerole). The repaired turns are
    ``conversation``, ``place``, ``nth``, ``role`` and ``text``, in the order of ``place`` and ``nth``.
    """
    placed = _place_turns(turns, conv_col, turn_col, role_col, text_col)
    mark = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    marked = placed.select("conversation", "turn", "place", F.substring("role", 1, 1).alias("initial"), mark.alias("mark"),
                           F.sha2("text", 256).alias("digest"), "role")
    # Repetitions are combined before the shuffle, and places are unique, so neither step has a large group.
    earliest = marked.groupBy("conversation", "role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    marked = marked.join(earliest, "place", "left").withColumn(
        "fault", F.when(F.col("mark") == "", 0).when(F.col("new").isNull(), 1).when(~F.col("mark").isin(".", "!", "?"), 2))
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    letter = F.when(F.col("fault") == 2, F.upper(role)).when(F.col("fault").isNotNull(), F.translate(role, _ROLES, "0123")).otherwise(role)
    in_order = F.array_sort(F.collect_list(F.struct("place", letter.alias("letter"))))
    blocks = marked.groupBy("conversation", F.shiftright("place", BLOCK_BITS).alias("block")).agg(
        F.min("place").alias("first_place"), F.array_join(F.transform(in_order, lambda x: x["letter"]), "").alias("letters"),
        F.min("turn").alias("first_turn"), F.max("turn").alias("last_turn"), F.count_distinct("turn").alias("turns"),
        *[F.count_if(F.col("fault") == i).alias(name) for i, name in enumerate(("blank", "duplicate", "truncated"))])
    whole = Window.partitionBy("conversation")
    roles = F.translate("letters", _LETTERS, _ROLES * 3)
    before = whole.orderBy("first_place")
    # A turn number or a pair of neighbours may lie on both sides of a cut.
    joint = F.concat(F.lag(F.right(roles, F.lit(1))).over(before), F.left(roles, F.lit(1)))
    blocks = write_table(blocks.withColumns({
        "n_blocks": F.count(F.lit(1)).over(whole), "last": F.lead("first_place").over(before).isNull(),
        "turns": F.col("turns") - F.coalesce((F.lag("last_turn").over(before) == F.col("first_turn")).cast("int"), F.lit(0)),
        "illegal": F.length(roles) - 1 - _legal_pairs(roles) + F.coalesce((~joint.isin("su", "ua", "au")).cast("int"), F.lit(0))}), "blocks")

    def steps(letters: pd.Series, start: pd.Series, after: pd.Series, last: pd.Series) -> pd.DataFrame:
        rows = []
        for x, state, costs, at_end in zip(letters, start, after, last, strict=True):
            found, cost, state = edit_turns(x, int(state), tuple(map(int, costs)))
            rows.append((_close(found, state), cost + _AT_END[state]) if at_end else (found, cost))
        return pd.DataFrame(rows, columns=["steps", "cost"])

    edited = blocks.join(_cut_conversations(blocks), "first_place", "left").withColumn("edits", F.pandas_udf(steps, "steps string, cost long")(
        "letters", F.coalesce("start", F.lit(0)), F.coalesce("after", F.array(*map(F.lit, _AT_END)).cast("array<long>")), "last"))
    edited = write_table(edited.select(*blocks.columns, "edits.*"), "edits")
    audit = F.translate("steps", "uaUA ", "IIRR")
    audits = F.transform(F.array_sort(F.collect_list(F.struct("first_place", audit.alias("audit")))), lambda x: x["audit"])
    report = edited.groupBy("conversation").agg(
        F.coalesce(F.max("last_turn") - F.min("first_turn") + 1 - F.sum("turns"), F.lit(0)).cast("long").alias("gaps"),
        *[F.sum(c).cast("long").alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")],
        F.array_join(audits, "").alias("audit"))
    each = (edited.select("first_place", F.posexplode(F.split("steps", " ")).alias("i", "step"))
            .select((F.col("first_place") + F.col("i")).alias("place"), "step"))
    done = placed.join(each, "place").select("*", F.posexplode(F.split("step", "")).alias("nth", "edit")).where(F.col("edit").isin(*"KUAua"))
    return report, done.select(
        "conversation", "place", "nth",
        F.when(F.lower("edit") == "u", "user").when(F.lower("edit") == "a", "assistant").otherwise(F.col("role")).alias("role"),
        F.when(F.col("edit").isin("u", "a"), "").otherwise(F.col("text")).alias("text"))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conversation`` and ``sha256`` of its turns as ``role:text``, joined by line feeds.

    A digest has to be computed in order, so the turns of one conversation pass
    through one task; they are read as a stream and none is held.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            ids, found = [], []
            for conversation, line in zip(batch.column("conversation").to_pylist(), batch.column("line").to_pylist(), strict=True):
                if state is None or conversation != current:
                    if state is not None:
                        ids.append(current)
                        found.append(state.hexdigest())
                    current, state = conversation, hashlib.sha256(line.encode())
                else:
                    state.update(b"\n" + line.encode())
            yield pa.record_batch([pa.array(ids, kind), pa.array(found, pa.string())], ["conversation", "sha256"])
        if state is not None:
            yield pa.record_batch([pa.array([current], kind), pa.array([state.hexdigest()])], ["conversation", "sha256"])

    id_type = repaired.schema["conversation"].dataType
    kind = pa.string() if id_type.typeName() == "string" else pa.int32() if id_type.typeName() == "integer" else pa.int64()
    lines = repaired.select("conversation", "place", "nth", F.concat_ws(":", "role", "text").alias("line"))
    return (lines.repartition("conversation").sortWithinPartitions("conversation", "place", "nth").select("conversation", "line")
            .mapInArrow(digest, f"conversation {id_type.simpleString()}, sha256 string"))
