"""Connected components over text identifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.session import scratch_path
from campusflow.sinks.files import checkpoint_table


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``; the
    component is named by its least node in binary order.

    Two steps alternate. The first ties the larger neighbours of each node to
    its least neighbour, the second ties each node's smaller neighbours to the
    least of them, so a chain of n links takes about log n rounds. Links stay
    distributed and are written out after each round, which ends their lineage;
    only a count and a checksum reach the driver. A node with very many links is
    one row on the side of the minima, so adaptive execution can split the other
    side. Self-links keep single nodes; links with a NULL end are ignored.
    """
    spark = links.sparkSession
    a, b = F.col("a"), F.col("b")
    path = scratch_path(spark, "components")
    links = links.toDF("a", "b").where(a.isNotNull() & b.isNotNull())
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    tied = checkpoint_table(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), f"{path}/0")
    seen, turn = None, 0
    while (state := tied.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != seen:
        seen, turn = state, turn + 1
        both = tied.unionByName(tied.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        up = both.join(least, "a").where(b > a).select(b.alias("a"), F.col("m").alias("b")).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("m"))
        down = up.join(least, "a").where(b != F.col("m")).select(b.alias("a"), F.col("m").alias("b"))
        tied = checkpoint_table(down.union(least.select("a", F.col("m").alias("b"))).where(a != b).distinct(), f"{path}/{turn}")
    return nodes.join(tied.toDF("node", "component"), "node", "left").select("node", F.coalesce("component", "node").alias("component"))
