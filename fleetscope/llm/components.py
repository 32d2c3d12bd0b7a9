"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node that has an edge to another; root is the smallest node of its component.

    ``edges`` has two columns of one orderable type.  Self-loops, repeated
    edges and nulls are ignored.  Each round links every larger neighbour of a
    node to the node's smallest neighbour, then every smaller one, which turns
    each component into a star around its smallest node in a number of rounds
    that grows with the logarithm of its size.  A hub's neighbours are never
    gathered: minima come from aggregations with partial sums, and the joins
    are ordinary equi-joins that adaptive execution may split.  Every round is
    checkpointed in the shared folder.
    """
    checkpoint_root(edges.sparkSession)
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    pairs = (edges.filter(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .distinct().checkpoint())
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.filter("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(
            F.explode(F.array(F.struct(F.col("u"), F.col("m").alias("v")),
                              F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")).select("e.*")
        pairs = small.filter("u != v").distinct().checkpoint()
