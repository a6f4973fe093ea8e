"""Connected components of a large graph, as joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.storage import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge.

    ``edges`` has two columns of one orderable type, in any direction; loops, repeats and rows
    with a null are ignored. Returns ``node`` and ``component``, its smallest reachable node.

    Each round first hangs the larger neighbours of every node on its smallest neighbour, then
    does the same for the smaller neighbours. Edges never outnumber those given, long chains
    halve in every round, and the table is checkpointed between rounds.
    """
    a, b = edges.columns
    current = checkpointed(
        edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct()
    )
    before = None
    while (state := _signature(current)) != before:
        before = state
        both = current.unionByName(current.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low")).withColumn("low", F.least("low", "node"))
        hung = (
            both.join(lowest, "node").where(F.col("root") > F.col("node"))
            .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        )
        lowest = hung.groupBy("node").agg(F.min("root").alias("low"))
        rest = hung.join(lowest, "node").where(F.col("root") != F.col("low"))
        current = checkpointed(
            rest.select(F.col("root").alias("node"), F.col("low").alias("root"))
            .unionByName(lowest.withColumnRenamed("low", "root")).distinct()
        )
    roots = current.select(F.col("root").alias("node")).distinct()
    return current.select("node", F.col("root").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )


def _signature(edges: DataFrame) -> tuple:
    mixed = F.xxhash64("node", "root").cast("decimal(20,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(mixed)).first())
