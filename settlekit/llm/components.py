"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` for every node of ``links`` (``a``, ``b``, both bigint).

    Nodes of one component share a ``component`` value, which has no further
    meaning.  Each round every cluster joins the smallest cluster it has a link
    to, and links are renamed accordingly until none is left between clusters.
    Clusters are compared by a one-to-one hash, so chains of neighbouring values
    shrink by a constant factor per round too.  Links from a row to itself only
    name a node; an empty table gives an empty result.
    """
    # XXH64 of a single 8-byte value is a bijection, so renamed nodes stay distinct.
    links = stored(links.select(F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b"), F.col("a").alias("_a"), F.col("b").alias("_b")), "links")
    cluster = stored(
        links.select(F.col("_a").alias("node"), F.col("a").alias("component"))
        .union(links.select(F.col("_b").alias("node"), F.col("b").alias("component"))).distinct(), "clusters")
    open_links = links.where("a <> b").select("a", "b")
    while not open_links.isEmpty():
        both_ways = open_links.union(open_links.select("b", "a"))
        joins = stored(both_ways.groupBy(F.col("a").alias("old")).agg(F.least("old", F.min("b")).alias("new")), "cluster-joins")
        cluster = stored(_rename(cluster, "component", joins), "clusters")
        moved = _rename(_rename(open_links, "a", joins), "b", joins)
        open_links = stored(moved.where("a <> b").select("a", "b").distinct(), "links")
    return cluster


def _rename(df: DataFrame, column: str, joins: DataFrame) -> DataFrame:
    """Replace old cluster names in ``column`` by the clusters they joined."""
    found = df.join(joins, df[column] == joins["old"], "left")
    return found.withColumn(column, F.coalesce("new", column)).drop("old", "new")
