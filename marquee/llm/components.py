"""Connected components of links between rows, as a few joins per round.

Each round every node points to its best neighbour (or stays), and the links
are carried over to the nodes pointed at; links within one node disappear. A
round removes at least a constant share of the linked nodes on average, so the
number of rounds grows with the logarithm of the longest chain. Best is the
smallest id in the first round, which folds the usual star around one row at
once, and a new hash of the id in each later one, which keeps long sorted
chains from folding one node at a time.

Nodes and links stay in tables in the shared checkpoint folder; nothing but
row counts reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import fresh_output_dir


def write_table(df: DataFrame, name: str) -> DataFrame:
    """Write a step's rows to the shared checkpoint folder and read them back.

    Later steps then start from these files, also after the loss of an executor.
    """
    spark = df.sparkSession
    path = fresh_output_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _links(a: Column, b: Column, df: DataFrame) -> DataFrame:
    return (df.where(a != b).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every linked node.

    ``a`` and ``b`` are the long columns that hold the ends of a link; links
    with a null end, from a node to itself, and repeated ones are allowed.
    """
    left = write_table(_links(F.col(a), F.col(b), links), "links")
    steps: list[DataFrame] = []
    while not left.isEmpty():
        turn = len(steps)
        rank = (lambda c: F.col(c)) if not turn else (lambda c, t=turn: F.xxhash64(F.col(c), F.lit(t)))
        ends = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        best = (ends.select("a", F.struct(rank("b").alias("rank"), F.col("b").alias("node")).alias("to"))
                .groupBy("a").agg(F.min("to").alias("to")))
        own = F.struct(rank("a").alias("rank"), F.col("a").alias("node"))
        steps.append(write_table(best.select(F.col("a").alias("node"), F.least(F.col("to"), own)["node"].alias("to")), "steps"))
        to_a, to_b = steps[-1].toDF("a", "to_a"), steps[-1].toDF("b", "to_b")
        left = write_table(_links(F.col("to_a"), F.col("to_b"), left.join(to_a, "a").join(to_b, "b")), "links")
    if not steps:
        return left.toDF("node", "component")
    found = steps[-1]
    for step in reversed(steps[:-1]):
        found = (step.join(found.toDF("to", "further"), "to", "left")
                 .select("node", F.coalesce("further", "to").alias("to")))
    found = write_table(found, "components")
    smallest = found.groupBy("to").agg(F.min("node").alias("component"))
    return found.join(smallest, "to").select("node", "component")
