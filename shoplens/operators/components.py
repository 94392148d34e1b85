"""Connected components of a graph held as an edge table, by alternating star operations.

Each round rewires every node to the smallest node it can see: first its
larger neighbours (large star), then its smaller ones (small star).  The graph
shrinks to one star per component, centred on the smallest node, in a number
of rounds that grows with the logarithm of the longest chain, not with its
length.  A round is made of equi-joins and min aggregations that combine
map-side; a node with very many neighbours stays an ordinary skewed join,
which adaptive execution splits.  Every round ends with a reliable checkpoint
(in ``spark.checkpoint.dir``), which cuts the lineage and lets a lost
executor's work be recomputed from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import checkpoint_root


def linked_memberships(rows: DataFrame, group: str, member: str) -> DataFrame:
    """Distinct (group, member) pairs of groups with at least two distinct members."""
    pairs = rows.filter(F.col(group).isNotNull() & F.col(member).isNotNull()) \
        .select(group, member).distinct()
    multi = (pairs.groupBy(group).agg(F.count(F.lit(1)).alias("_members"))
             .filter(F.col("_members") > 1).select(group))
    return pairs.join(multi, group, "left_semi")


def hub_edges(memberships: DataFrame, group: str, member: str) -> DataFrame:
    """Edges (node, hub) that connect each group through its smallest member: one per membership, not per pair."""
    hubs = memberships.groupBy(group).agg(F.min(member).alias("hub"))
    return (memberships.join(hubs, group).filter(F.col(member) != F.col("hub"))
            .select(F.col(member).alias("node"), "hub"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("high", "low").union(edges.select(F.col("low"), F.col("high"))).toDF("node", "other")
    nearest = both.groupBy("node").agg(F.min("other").alias("nearest"))
    return (both.join(nearest, "node").filter(F.col("other") > F.col("node"))
            .select(F.col("other").alias("high"), F.least("node", "nearest").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    nearest = edges.groupBy("high").agg(F.min("low").alias("nearest"))
    moved = (edges.join(nearest, "high").filter(F.col("low") != F.col("nearest"))
             .select(F.col("low").alias("high"), F.col("nearest").alias("low")))
    return moved.union(nearest.select("high", F.col("nearest").alias("low"))).distinct()


def component_labels(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component_id) for every node with an edge to another node.

    ``component_id`` is the smallest node of the component.  Edges with a NULL
    end and loops are ignored; direction and repetition don't matter.
    """
    checkpoint_root(edges.sparkSession)
    current = (edges.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"),
                            (F.col(left) != F.col(right)).alias("_link"))
               .filter("_link").select("high", "low").distinct().checkpoint())
    seen = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == seen:
            break
        seen = state
        current = _small_star(_large_star(current)).checkpoint()
    centres = current.select(F.col("low").alias("node"), F.col("low").alias("component_id")).distinct()
    return current.select(F.col("high").alias("node"), F.col("low").alias("component_id")).union(centres)


def connected_components(memberships: DataFrame, group: str, member: str) -> DataFrame:
    """(member, component_id, component_size) for every member of ``memberships``.

    Members are linked when they share a group; each group needs two distinct
    members or more (see ``linked_memberships``).  ``component_id`` is the
    smallest member id of the component.
    """
    labels = component_labels(hub_edges(memberships, group, member), "node", "hub")
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select(F.col("node").alias(member), "component_id", "component_size")
