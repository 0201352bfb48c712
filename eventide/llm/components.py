"""Connected components of a graph given by its links, without gathering a component anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import materialize


def hang_on_smallest(links: DataFrame, keep_self: bool) -> DataFrame:
    """Link every neighbour of ``a`` (and ``a`` itself with ``keep_self``) to the smallest of them.

    The smallest neighbour is an aggregate with partial sums and is joined back,
    so a node with very many links is split over tasks like any skewed join.
    """
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    least = least.withColumn("least", F.least("a", "least"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if keep_self:
        moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); the component is its smallest node.

    Links have no direction; repeated links and links of a node to itself do no
    harm. Rounds of two steps pull all nodes of a component to its smallest
    node: first larger neighbours move to the smallest neighbour, then smaller
    ones. Each round is stored in the shared checkpoint folder; the number of
    rounds grows with the logarithm of the longest chain.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a != b").distinct())
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        larger = (links.select(F.col("b").alias("a"), F.col("a").alias("b")).join(least, "a")
                  .select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct())
        links = materialize(hang_on_smallest(larger, keep_self=True)
                            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen:
            break
        seen = state
    return links.groupBy("a").agg(F.min("b").alias("component")).select(F.col("a").alias("node"), "component") \
        .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
