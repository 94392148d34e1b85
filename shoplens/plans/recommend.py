"""Product recommendations from what shoppers with the same interests look at and buy.

Each shopper's interest in a product is a weighted count of their views, carts
and orders of it.  A shopper's strongest interests form a profile of bounded
size; products that share many profiles are related, and each product keeps
its closest relatives.  A shopper gets the relatives of their profile, ranked
by how strongly the profile points to them.  Both joins are bounded by the
sizes of profile and relatives, so no shopper is ever scored against the whole
catalogue.  Shoppers are scored in portions, and what a portion shuffled is
deleted when it is done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators.sales import placed_rows
from shoplens.plans.quality import first_deliveries
from shoplens.session import stored
from shoplens.sources.tables import ShopTables, open_tables

# Weight of each action type; a placed order row weighs as much as an order action.
ACTION_WEIGHTS = {"website_visit": 1.0, "click": 1.0, "wishlist": 2.0, "add_to_cart": 3.0, "order": 5.0}
ORDER_ROW_WEIGHT = 5.0
# Profile rows of one portion of shoppers and of one of its tasks, and the most portions.
PORTION_ROWS, TASK_ROWS, MOST_PORTIONS = 2_000_000, 50_000, 16


def interests(t: ShopTables) -> DataFrame:
    """(user_id, product_id, strength) of known users; a redelivered action counts once."""
    weights = F.create_map(*[F.lit(x) for pair in ACTION_WEIGHTS.items() for x in pair])
    actions = (first_deliveries(t.actions).filter(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
               .select("user_id", "product_id", weights[F.col("action_type")].alias("weight")).filter("weight is not null"))
    orders = placed_rows(t.orders).filter(F.col("user_id").isNotNull()) \
        .select("user_id", "product_id", F.lit(ORDER_ROW_WEIGHT).alias("weight"))
    return actions.unionByName(orders).groupBy("user_id", "product_id").agg(F.log1p(F.sum("weight")).alias("strength"))


def _strongest(rows: DataFrame, per: str, by: str, n: int) -> DataFrame:
    """The ``n`` rows of each ``per`` with the largest ``by``; ties by product id."""
    order = Window.partitionBy(per).orderBy(F.desc(by), "product_id")
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)


def recommend(strengths: DataFrame, k: int = 10, profile_size: int = 20, relatives: int = 20) -> DataFrame:
    """(user_id, product_id, rank, score): the ``k`` best products per user of ``strengths`` (see ``interests``).

    Products a user already knows may come back: many are bought again.
    """
    profiles = stored(_strongest(strengths, "user_id", "strength", profile_size).drop("rank"), "interest-profiles", tidy=True)
    sizes = profiles.groupBy("product_id").agg(F.sum(F.col("strength") * F.col("strength")).alias("size"))
    other = profiles.toDF("user_id", "seen", "seen_strength")
    # Each pair is added up once and then counts for both of its products.
    together = (profiles.join(other, "user_id").filter("product_id < seen")
                .groupBy("seen", "product_id").agg(F.sum(F.col("strength") * F.col("seen_strength")).alias("both")))
    # Cosine similarity, so that the best-seller isn't everything's closest relative.
    alike = (together.join(sizes, "product_id").join(sizes.toDF("seen", "seen_size"), "seen")
             .select("seen", "product_id", (F.col("both") / F.sqrt(F.col("size") * F.col("seen_size"))).alias("likeness")))
    ways = F.array(F.struct("seen", "product_id", "likeness"),
                   F.struct(F.col("product_id").alias("seen"), F.col("seen").alias("product_id"), "likeness"))
    related = stored(_strongest(alike.select(F.inline(ways)), "seen", "likeness", relatives)
                     .groupBy("seen").agg(F.collect_list(F.struct("product_id", "likeness")).alias("relatives")), "related-products", tidy=True)
    rows = profiles.count()
    portions = min(MOST_PORTIONS, 1 + rows // PORTION_ROWS)
    tasks = 1 + rows // portions // TASK_ROWS
    best = None
    for portion in range(portions):
        own = other.filter(F.pmod(F.xxhash64("user_id"), F.lit(portions)) == portion)
        # A shopper's rows meet once, for the sums and the ranking; the relatives of a product travel as one row.
        scored = (own.join(related, "seen").repartition(tasks, "user_id").select("user_id", "seen_strength", F.inline("relatives"))
                  .groupBy("user_id", "product_id")
                  .agg(F.round(F.sum(F.col("seen_strength") * F.col("likeness")), 6).alias("score")))
        part = stored(_strongest(scored, "user_id", "score", k).select("user_id", "product_id", "rank", "score"), "recommendations", tidy=True)
        best = part if best is None else best.unionByName(part)
    return best


def product_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best-scoring products per shopper (a top-k report)."""
    return recommend(interests(open_tables(spark, data_dir)), k)
