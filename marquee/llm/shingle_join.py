"""Classes of texts that share most of their word shingles.

Two texts are linked when the Jaccard similarity of their shingle sets
reaches a threshold; linked texts, directly or through others, form a class.
The join is exact: no link between different texts is missed.

1. One pass over the texts gives each set's parity sketch (see
   ``marquee.llm.shingles``) and its keys. Sets without a common key can't be
   similar. Most keys occur once and are dropped right after the shuffle, and
   each text leaves out the most common ones that it can spare.
2. Equal sets are linked through a digest of the set.
3. Under each shared key, every text is compared with the first one only. That
   is enough for almost all copies, and linear in the size of a group.
4. Texts that share a key but are still in different classes are compared
   with each other. A key that very many of them have is cut into blocks, and
   each task compares one block with another.

Candidates are first tested on sizes and parity bits, which can only
overestimate the similarity; the sets of the rest are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.components import connected_components, write_table
from marquee.llm.shingles import SizeBands, parity_bits, shingle_sets
from marquee.llm.words import mix

_ROWS = 500
#: Equal sets are first gathered in so many groups, so that one set may be that of most texts.
_SALTS = 1024
#: One task compares about so many texts under a key with as many others.
_BLOCK_ROWS = 10_000
#: Tables of up to so many ids or pairs of ids (16 MB) are sent to every task.
_MOST_SENT = 1_000_000
_ABOUT = pa.struct([("size", pa.int32()), ("digest", pa.list_(pa.int64())), ("bits", pa.list_(pa.int64())),
                    ("spare", pa.list_(pa.int32())), ("own", pa.int32())])


def _sketches(docs: DataFrame, id_col: str, text_col: str, width: int, bands: SizeBands) -> DataFrame:
    """Rows of (key, id), and for each text one with its set's size, digest and parity bits."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for whole in batches:
            seen.clear()
            for low in range(0, whole.num_rows, _ROWS):
                batch = whole.slice(low, _ROWS)
                keys, owners, about = [], [], []
                for i, shingles in enumerate(shingle_sets(batch.column(1), width)):
                    digest = np.array([np.bitwise_xor.reduce(shingles), shingles.sum(dtype=np.uint64)], np.uint64).view(np.int64)
                    found, spare = bands.keys(shingles)
                    about.append({"size": len(shingles), "digest": digest, "spare": spare, "own": bands.band(len(shingles)) & 1,
                                  "bits": parity_bits(shingles) if len(shingles) else None})
                    if digest.tobytes() not in seen:  # of equal sets in a batch one needs keys
                        seen.add(digest.tobytes())
                        keys.append(found.view(np.int64))
                        owners.append(np.full(len(keys[-1]), i))
                # Rows about a set need no key; theirs only spreads them evenly.
                spread = mix(np.array([a["digest"][0] for a in about]).view(np.uint64) + np.arange(len(about), dtype=np.uint64)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(spread), batch.column(0), pa.array(about, _ABOUT)], ["key", "id", "about"])
                if keys:
                    owner = np.concatenate(owners)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(keys)), batch.column(0).take(pa.array(owner)), pa.nulls(len(owner), _ABOUT)],
                        ["key", "id", "about"])

    return docs.select(F.col(id_col).cast("long").alias("id"), text_col).mapInArrow(
        sketch, "key long, id long, about struct<size: int, digest: array<bigint>, bits: array<bigint>, spare: array<int>, own: int>")


def _without_spare_keys(shared: DataFrame, sets: DataFrame) -> DataFrame:
    """(key, id, first) without the most common keys that each text can spare.

    A key also needs a text whose own size band it is for: two texts that both
    have it as the smaller partner meet in their own band.
    """
    about = sets.where(F.col("id").isNotNull()).groupBy("id").agg(F.min(F.struct("spare", "own")).alias("about"))
    order, under_key = Window.partitionBy("id", "odd").orderBy(F.desc("holders"), "key"), Window.partitionBy("key")
    return (shared.withColumn("odd", F.col("key").bitwiseAND(F.lit(1)).cast("int"))
            .withColumn("place", F.row_number().over(order))
            .join(about, "id").where(F.col("place") > F.element_at("about.spare", F.col("odd") + 1))
            .select("key", "id", (F.col("odd") == F.col("about.own")).alias("own"))
            .withColumn("first", F.min("id").over(under_key)).withColumn("last", F.max("id").over(under_key))
            .withColumn("useful", F.max("own").over(under_key))
            .where((F.col("first") < F.col("last")) & F.col("useful")).select("key", "id", "first"))


def _equal_sets(sets: DataFrame) -> DataFrame:
    """Links from each text to the first one with the same set, in two steps."""
    sets = sets.where((F.col("size") > 0) & F.col("id").isNotNull()).select("id", "digest", "size")
    salted = Window.partitionBy("digest", "size", F.pmod(F.xxhash64("id"), F.lit(_SALTS)))
    near = sets.withColumn("first", F.min("id").over(salted))
    firsts = near.where(F.col("id") == F.col("first")).withColumn("first", F.min("id").over(Window.partitionBy("digest", "size")))
    return near.select("id", "first").unionByName(firsts.select("id", "first")).where(F.col("id") != F.col("first"))


def _in_blocks(split: DataFrame, own: str, other: str) -> DataFrame:
    """One side of a join of texts under a key, for each block of the other side.

    ``holders`` is the number of texts under the key. The side's own block of
    each text comes from its id and stands in column ``own``.
    """
    blocks = F.ceil(F.col("holders") / _BLOCK_ROWS).cast("int")
    return (split.withColumn(own, F.pmod(F.xxhash64("id"), blocks).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), blocks - 1))).drop("holders"))


def _sent_if_small(df: DataFrame) -> DataFrame:
    """Have a written table of ids sent to all tasks if it is small, else shuffled."""
    return F.broadcast(df) if df.count() <= _MOST_SENT else df


def _bits_unlike(a: str, b: str) -> Column:
    """In how many parity bits two sets differ, at the smaller number of bits."""
    def folded(x: str, other: str) -> Column:
        half = (F.size(x) / 2).cast("int")
        return F.when(F.size(x) > F.size(other), F.zip_with(
            F.slice(x, 1, half), F.slice(x, half + 1, half), lambda p, q: p.bitwiseXOR(q))).otherwise(F.col(x))
    return F.aggregate(F.zip_with(folded(a, b), folded(b, a), lambda p, q: F.bit_count(p.bitwiseXOR(q))),
                       F.lit(0), lambda total, x: total + x)


def _similar(common: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    return 100 * common >= percent * (size_a + size_b - common)


def _plausible(percent: int) -> Column:
    """Whether sizes and parity bits of the sets a and b allow that they are similar."""
    # Sets that differ in d of n shingles in all have (n - d) / 2 in common.
    return (_similar(F.least("size_a", "size_b"), F.col("size_a"), F.col("size_b"), percent)
            & ((100 + percent) * _bits_unlike("bits_a", "bits_b") <= (100 - percent) * (F.col("size_a") + F.col("size_b"))))


def _verified(likely: DataFrame, docs: DataFrame, id_col: str, text_col: str, width: int, bands: SizeBands) -> DataFrame:
    """Those of a table of pairs (a, b) of ids whose shingle sets are similar enough."""

    @F.arrow_udf("array<long>")
    def shingles(texts: pa.Array) -> pa.Array:
        return pa.array([s.view(np.int64) for s in shingle_sets(texts, width)], pa.list_(pa.int64()))

    wanted = write_table(likely.select(F.col("a").alias("id")).union(likely.select("b")).distinct(), "wanted")
    texts = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
             .join(_sent_if_small(wanted), "id", "left_semi"))
    full = write_table(texts.select("id", shingles("text").alias("shingles")), "shingles")
    both = (full.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")).join(_sent_if_small(likely), "a")
            .join(full.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b"))
    return both.where(_similar(F.size(F.array_intersect("of_a", "of_b")), F.size("of_a"), F.size("of_b"), bands.percent)).select("a", "b")


def similar_text_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                         percent: int = 80) -> DataFrame:
    """One row for each text: the id, ``n_shingles`` and ``component_id``.

    ``n_shingles`` is the number of distinct runs of ``width`` words (white
    space parts words, A-Z count as a-z); a shorter text has one run, all its
    words. ``component_id`` is the smallest id in the text's class, its own if
    it is like no other. Null and empty texts have no shingles and are alone.

    Ids are whole numbers. Rows with the same id count as one text with
    several versions: each gives a row, and all are in one class. Rows with a
    null id have a null class. Other columns of ``docs`` are ignored.
    """
    bands = SizeBands(percent)
    under_key = Window.partitionBy("key")
    rows = (_sketches(docs, id_col, text_col, width, bands)
            .withColumn("first", F.min("id").over(under_key)).withColumn("last", F.max("id").over(under_key))
            .withColumn("holders", F.count(F.lit(1)).over(under_key))
            .where(F.col("about").isNotNull() | (F.col("first") < F.col("last"))))
    found = write_table(rows.select("key", "id", "holders", "about"), "sketches")
    sets = found.where(F.col("about").isNotNull()).select("id", "about.*")
    shared = write_table(_without_spare_keys(found.where(F.col("about").isNull()).drop("about"), sets), "shared")

    def verified(pairs: DataFrame) -> DataFrame:
        return _verified(write_table(pairs.select("a", "b").distinct(), "candidates"), docs, id_col, text_col, width, bands)

    def side(x: str) -> DataFrame:
        return sets.select(F.col("id").alias(x), F.col("size").alias(f"size_{x}"), F.col("bits").alias(f"bits_{x}"))

    to_first = shared.where(F.col("id") != F.col("first")).select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    to_first = to_first.join(side("a"), "a").join(side("b"), "b").where(_plausible(percent))
    links = write_table(verified(to_first).unionByName(_equal_sets(sets).toDF("a", "b")), "similar")
    classes = connected_components(links, "a", "b")
    classed = write_table(
        shared.select("key", "id").join(classes.withColumnRenamed("node", "id"), "id", "left")
        .select("key", "id", F.coalesce("component", "id").alias("class")), "classed")
    # An aggregate and a join, as a window would take all rows of a key through one task.
    mixed = (classed.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.count(F.lit(1)).alias("holders"))
             .where(F.col("low") < F.col("high")).select("key", "holders"))
    split = write_table(classed.join(mixed, "key"), "split")
    left = _in_blocks(split, "block_a", "block_b").withColumnsRenamed({"id": "a", "class": "class_a"}).join(side("a"), "a")
    right = _in_blocks(split, "block_b", "block_a").withColumnsRenamed({"id": "b", "class": "class_b"}).join(side("b"), "b")
    across = left.join(right, ["key", "block_a", "block_b"]).where((F.col("class_a") < F.col("class_b")) & _plausible(percent))
    classes = connected_components(links.unionByName(verified(across)), "a", "b")
    return (sets.join(classes.withColumnRenamed("node", "id"), "id", "left")
            .select(F.col("id").alias(id_col), F.col("size").cast("long").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id")))
