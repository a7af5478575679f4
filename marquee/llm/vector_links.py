"""Classes of vectors that nearly point the same way, found through graphs.

The vectors of one label are dealt into shards of bounded size, and each shard
gets a navigable small-world graph (see ``marquee.llm.neighbour_graph``) that is
written as a table, one row for each vector with its links. Each vector then
searches its own shard's graph and those of the shards before it, so that every pair of
shards meets once. What a search finds is verified by cosine in double
precision.

Equal vectors are one node with a weight. A task takes the links in parts, counts those of each
node and passes on only as many of them as hold its classes together.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm import neighbour_graph
from marquee.llm.components import connected_components, write_table
from marquee.llm.vector_columns import finite

#: The search compares in single precision and may be off by less than this.
_SLACK = 1e-4


def _unit(vectors: pd.Series) -> np.ndarray:
    width = int(vectors.map(len).max())
    found = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        found[i, :len(v)] = v
    found /= np.abs(found).max(axis=1, keepdims=True)  # very small or large components keep their precision
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> list[int]:
    """Join the classes in ``root`` by the links, and give the places of those that were needed."""
    needed = []
    for i in np.flatnonzero(root[a] != root[b]).tolist():
        x, y = a[i], b[i]
        while root[x] != x:
            root[x] = x = root[root[x]]
        while root[y] != y:
            root[y] = y = root[root[y]]
        if x != y:
            root[max(x, y)] = min(x, y)
            needed.append(i)
    while needed and (root[root] != root).any():
        root[:] = root[root]
    return needed


def similar_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                    least: float = 0.93, shard_rows: int = 32768) -> DataFrame:
    """One row for each vector: the id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their labels are equal and not null and their
    cosine is at least ``least``. ``n_links`` counts the other vectors linked
    directly; ``component_id`` is the smallest id reachable by links, the
    vector's own included; ``kept`` marks the one vector of each class with that id.

    Null, zero and empty vectors and those with a component that is null or not finite have
    no links. The shorter of two vectors is filled up with zeros. Rows with
    the same id and vector are linked like other equal ones. Rows with a null
    id have no links and a null class. Other columns of ``rows`` are ignored.

    Every shard of a label is searched for each of the label's vectors. A search takes
    little longer in a larger graph, so ``shard_rows`` should be as large as a task can hold.
    """
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    usable = (F.col("id").isNotNull() & F.col("label").isNotNull() & finite(F.col("vector"))
              & F.exists("vector", lambda x: x != 0))
    linked = rows.where(F.coalesce(usable, F.lit(False)))
    # Equal vectors are gathered before the shuffle, so that one may be most of all.
    nodes = write_table(linked.groupBy("label", "vector").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("weight")), "vectors")
    shards = nodes.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / shard_rows).cast("int").alias("shards"))
    dealt = nodes.join(shards, "label").withColumn("shard", F.pmod(F.xxhash64("node", "vector"), F.col("shards")).cast("int"))
    kind = rows.schema["label"].dataType.simpleString()
    vector_kind = rows.schema["vector"].dataType.simpleString()

    def index(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.iloc[np.random.default_rng(7).permutation(np.argsort(shard["node"].to_numpy(), kind="stable"))]
        graph = neighbour_graph.build(_unit(shard["vector"]).astype(np.float32))
        links = [[level[i] for level in graph if i < len(level)] for i in range(len(shard))]
        return shard.assign(place=np.arange(len(shard), dtype=np.int32), links=links)

    graphs = write_table(dealt.groupBy("label", "shard").applyInPandas(
        index, f"label {kind}, vector {vector_kind}, node long, weight long, shards int, shard int, place int, links array<array<int>>"), "graphs")

    def found(graph: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(graph) or not len(asked):
            return pd.DataFrame({"node": [], "other": [], "links": [], "joins": []}).astype({"node": "int64", "other": "int64", "links": "int64", "joins": bool})
        graph, asked = graph.sort_values("place"), asked.sort_values("place")
        width = max(graph["vector"].map(len).max(), asked["vector"].map(len).max())
        held, own = _unit(graph["vector"]), _unit(asked["vector"])
        held, own = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (held, own))
        levels = neighbour_graph.levels_of(len(held))
        links = [np.stack([row[i] for row in graph["links"].iloc[:n]]).astype(np.int64) for i, n in enumerate(levels)]
        same = graph["shard"].iloc[0] == asked["shard"].iloc[0]
        of_a, of_b, weight_a, weight_b = (x[c].to_numpy() for c in ("node", "weight") for x in (asked, graph))
        links_a, links_b, chain = np.zeros(len(own)), np.zeros(len(held)), []
        root, shift = np.arange(len(own) + len(held)), 0 if same else len(own)
        for some_a, some_b in neighbour_graph.links_above(held.astype(np.float32), links, own.astype(np.float32), least - _SLACK, own=same):
            for i in range(0, len(some_a), 65536):
                a, b = some_a[i:i + 65536], some_b[i:i + 65536]
                keep = np.einsum("nd,nd->n", own[a], held[b]) >= least
                a, b = a[keep], b[keep]
                links_a += np.bincount(a, weights=weight_b[b], minlength=len(own))
                links_b += np.bincount(b, weights=weight_a[a], minlength=len(held))
                needed = _join(root, a, b + shift)
                chain.append(pd.DataFrame({"node": of_a[a[needed]], "other": of_b[b[needed]], "links": 0, "joins": True}))
        counts = [pd.DataFrame({"node": nodes, "other": -1, "links": n.astype(np.int64), "joins": False})[n > 0]
                  for nodes, n in ((of_a, links_a), (of_b, links_b))]
        return pd.concat(counts + [c for c in chain if len(c)])

    as_graph = graphs.withColumn("later", F.explode(F.sequence(F.col("shard"), F.col("shards") - 1))).withColumn("earlier", F.col("shard"))
    as_asked = (graphs.drop("links").withColumn("earlier", F.explode(F.sequence(F.lit(0), F.col("shard")))).withColumn("later", F.col("shard")))
    links = write_table(as_graph.groupBy("label", "earlier", "later").cogroup(as_asked.groupBy("label", "earlier", "later")).applyInPandas(
        found, "node long, other long, links long, joins boolean"), "vector-links")
    counts = links.where(~F.col("joins")).groupBy("node").agg(F.sum("links").alias("others"))
    classes = connected_components(links.where("joins"), "node", "other")
    placed = (nodes.join(counts, "node", "left").join(classes, "node", "left")
              .select("label", "vector", (F.coalesce("others", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                      F.coalesce("component", "node").alias("component")))
    members = linked.join(placed, ["label", "vector"]).select("id", "n_links", "component")
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    return members.unionByName(alone).select(
        F.col("id").alias(id_col), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))
