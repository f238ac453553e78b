"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldvein.llm.scratch import Scratch


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of `edges` (columns a and b, bigint): the smallest node reachable.

    Each round every node hooks to the neighbour, or itself, that is first in an order
    drawn anew for the round, and the edges are rewritten between the hooked-to nodes. A
    path, a star and a dense group all shrink by a constant factor a round. Nothing is
    gathered by node: hooks are map-side combined minima, and a hub's edges are an ordinary
    skewed join. Edges with a null end and loops are ignored; an empty graph has no nodes."""
    scratch, result = Scratch(edges.sparkSession), Scratch(edges.sparkSession)
    left = scratch.save(edges.where("a <> b").select("a", "b").distinct())
    labels, turn = None, 0
    while labels is None or not left.isEmpty():
        turn += 1
        rank = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("rank"), c.alias("id"))
        ways = left.union(left.select("b", "a"))
        hook = ways.groupBy("a").agg(F.least(rank(F.col("a")), F.min(rank(F.col("b")))).getField("id").alias("to"))
        hook = scratch.save(hook.withColumnRenamed("a", "from"))
        if labels is None:
            labels = hook.select(F.col("from").alias("node"), F.col("to").alias("component"))
        else:
            labels = scratch.save(labels.join(hook, F.col("component") == F.col("from"), "left")
                                  .select("node", F.coalesce("to", "component").alias("component")))
        left = scratch.save(left.join(hook.toDF("a", "x"), "a").join(hook.toDF("b", "y"), "b")
                            .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    smallest = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    found = result.save(labels.join(smallest, "component").select("node", F.col("smallest").alias("component")))
    scratch.drop()
    return found
