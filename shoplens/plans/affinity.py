"""Product affinity: products that are ordered together, in pairs and in linked groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.components import connected_components, linked_memberships
from shoplens.operators.ranking import top_n_per_group
from shoplens.session import stored
from shoplens.sources.tables import open_tables


def product_affinity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the co-order graph, for products linked to at least one other.

    All statuses count; repeated rows and link multiplicities do not matter.
    """
    t = open_tables(spark, data_dir)
    members = linked_memberships(t.orders, "order_id", "product_id")
    return connected_components(members, "order_id", "product_id")


def affinity_pairs(members: DataFrame, partners: int = 10, min_orders: int = 5) -> DataFrame:
    """For each product, the ``partners`` others most strongly ordered together with it, by lift.

    ``members`` are distinct (order_id, product_id) rows, stored, since they are
    read several times.  Products in fewer than ``min_orders`` orders can't be
    in a pair that counts, so they go before orders are joined with themselves; the
    pairs of an order are counted map-side.
    """
    total = members.select("order_id").distinct().count()
    sizes = members.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders")).filter(F.col("orders") >= min_orders)
    usual = members.join(sizes, "product_id", "left_semi").select("order_id", "product_id")
    low, high = usual.toDF("order_id", "low"), usual.toDF("order_id", "high")
    pairs = (low.join(high, "order_id").filter("low < high").groupBy("low", "high").agg(F.count(F.lit(1)).alias("pair_orders"))
             .filter(F.col("pair_orders") >= min_orders))
    both = pairs.select(F.inline(F.array(*[F.struct(F.col(a).alias("product_id"), F.col(b).alias("other_product_id"), "pair_orders")
                                           for a, b in (("low", "high"), ("high", "low"))])))
    sized = (both.join(sizes, "product_id")
             .join(sizes.select(F.col("product_id").alias("other_product_id"), F.col("orders").alias("other_orders")), "other_product_id"))
    # For one product, lift grows with this share of the other's orders; as a decimal, it is exact enough for equal lifts to tie.
    share = F.col("pair_orders").cast("decimal(18,0)") / F.col("other_orders").cast("decimal(18,0)")
    best = top_n_per_group(sized.withColumn("_share", share), ["product_id"],
                           [F.desc("_share"), F.desc("pair_orders"), F.asc("other_product_id")], partners, rank_col="pair_rank")
    together = F.col("pair_orders").cast("double")
    return best.select("product_id", "pair_rank", "other_product_id", "pair_orders", (together / total).alias("support"),
                       (together * total / (F.col("orders").cast("double") * F.col("other_orders"))).alias("lift"))


def product_affinity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, the ten products most strongly ordered together with it, with support and lift."""
    members = open_tables(spark, data_dir).orders.select("order_id", "product_id").distinct()
    return affinity_pairs(stored(members, "order-products"))
