"""Per-customer profiles, value inputs, segments and age bands."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.ages import AS_OF_DATE, age_band, age_years
from shoplens.functions.dates import month_text
from shoplens.functions.numbers import CENTS, to_double
from shoplens.operators.sales import net_total, net_total_or_zero, placed_rows, sales_groups
from shoplens.session import stored
from shoplens.sources.tables import ShopTables, open_tables

# Day recency is measured to: the last day of the order data's span.
RECENCY_AS_OF = dt.date(2024, 12, 31)
# Day the age group report takes ages on: the end of its first year of data.
REPORT_AS_OF = dt.date(2022, 12, 31)
# Base-2 logarithm of the buyers a sketch keeps: 128 KB, exact up to that many, and within 1 % of the union beyond.
SKETCH_SIZE = 14


def shopper_age_bands(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF_DATE) -> DataFrame:
    """Each shopper's age on ``as_of`` and both age bands the analyses use."""
    t = open_tables(spark, data_dir)
    age = age_years("date_of_birth", as_of)
    return t.shoppers.select("id", age.alias("age"), age_band(age).alias("age_group"),
                             age_band(age, fallback="60+").alias("sales_age_group"))


def _user_net(t: ShopTables) -> DataFrame:
    """Exact net sales per user over placed rows with a known product and offer."""
    groups = sales_groups(t.orders.filter(F.col("user_id").isNotNull()), t.products, t.offers,
                          keys=["user_id"])
    return groups.groupBy("user_id").agg(net_total().alias("_net"))


def age_group_report(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Shoppers, visitors, buyers and net sales per age band, with ages taken on ``as_of``.

    Minors and unknown ages form the NULL band.  Rows of any date count.
    """
    t = open_tables(spark, data_dir)
    visited = (t.actions.filter((F.col("action_type") == F.lit("website_visit")) & F.col("user_id").isNotNull())
               .select("user_id").distinct().withColumn("_visited", F.lit(True)))
    bought = placed_rows(t.orders).filter(F.col("user_id").isNotNull()).select("user_id").distinct() \
        .withColumn("_bought", F.lit(True))
    net = (sales_groups(t.orders.filter(F.col("user_id").isNotNull()), t.products, t.offers, keys=["user_id"])
           .groupBy("user_id").agg(F.sum("net_scaled").alias("net_scaled")))
    bands = t.shoppers.select(F.col("id").alias("user_id"), age_band(age_years("date_of_birth", as_of)).alias("age_group"))
    return (bands.join(visited, "user_id", "left").join(bought, "user_id", "left").join(net, "user_id", "left")
            .groupBy("age_group").agg(F.count(F.lit(1)).alias("shoppers"), F.count("_visited").alias("visitors"),
                                      F.count("_bought").alias("buyers"), to_double(net_total_or_zero()).alias("net_sales")))


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per shopper: placed rows, orders, first and last day, cancellations, net sales."""
    t = open_tables(spark, data_dir)
    st = F.col("status")
    placed = st == F.lit("placed")
    activity = (t.orders.filter(F.col("user_id").isNotNull())
                .groupBy("user_id")
                .agg(F.count_if(placed).alias("placed_rows"),
                     F.count_distinct(F.when(placed, F.col("order_id"))).alias("orders"),
                     F.min(F.when(placed, F.col("date"))).alias("first_order_day"),
                     F.max(F.when(placed, F.col("date"))).alias("last_order_day"),
                     F.count_if(st == F.lit("cancelled")).alias("cancelled_rows")))
    shoppers = t.shoppers.select(F.col("id").alias("user_id"))
    zero = F.lit(0).cast("bigint")
    return (shoppers.join(activity, "user_id", "left").join(_user_net(t), "user_id", "left")
            .select("user_id",
                    F.coalesce("placed_rows", zero).alias("placed_rows"),
                    F.coalesce("orders", zero).alias("orders"),
                    "first_order_day", "last_order_day",
                    F.coalesce("cancelled_rows", zero).alias("cancelled_rows"),
                    to_double(F.coalesce("_net", F.lit(0).cast(CENTS))).alias("net_sales")))


def rfm_values(t: ShopTables, as_of: dt.date = RECENCY_AS_OF) -> DataFrame:
    """Per buyer: recency_days, frequency (distinct orders) and monetary (net sales)."""
    rows = placed_rows(t.orders).filter(F.col("user_id").isNotNull() & F.col("date").isNotNull())
    base = rows.groupBy("user_id").agg(
        F.datediff(F.lit(as_of), F.max("date")).cast("int").alias("recency_days"),
        F.count_distinct("order_id").alias("frequency"))
    net = sales_groups(rows, t.products, t.offers, keys=["user_id"]).groupBy("user_id") \
        .agg(net_total().alias("_net"))
    return base.join(net, "user_id", "left").select(
        "user_id", "recency_days", "frequency",
        to_double(F.coalesce("_net", F.lit(0).cast(CENTS))).alias("monetary"))


def customer_rfm_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer, days since last placed order, distinct orders and net sales."""
    return rfm_values(open_tables(spark, data_dir))


def open_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that shoppers put in the cart and have not ordered since, with the time of the last such action.

    An order at that very time closes the cart.  The log is reduced to one row
    per user and product before it meets the shoppers and products.
    """
    t = open_tables(spark, data_dir)
    latest = lambda kind: F.max(F.when(F.col("action_type") == F.lit(kind), F.col("action_timestamp")))
    carts = (t.actions.filter(F.col("action_type").isin("add_to_cart", "order") & F.col("action_timestamp").isNotNull()
                              & F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
             .groupBy("user_id", "product_id").agg(latest("add_to_cart").alias("carted_at"), latest("order").alias("_ordered_at"))
             .filter("carted_at is not null and (_ordered_at is null or _ordered_at < carted_at)"))
    products = t.products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"), "price")
    return (carts.join(t.shoppers.select(F.col("id").alias("user_id")), "user_id", "left_semi").join(products, "product_id")
            .select("user_id", "product_id", "carted_at", "product_name", "price"))


# Segment names, from the lowest to the highest average spend.
SEGMENT_NAMES = ("dormant", "occasional", "regular", "champion")


def customer_segments(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster buyers into value segments from recency, frequency and spend.

    Features are log-scaled and standardised, then k-means (Spark ML, run on
    the executors) forms ``k`` clusters.  Clusters are named by their average
    spend, lowest first.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    rfm = rfm_values(open_tables(spark, data_dir))
    feats = rfm.select(
        "user_id", "recency_days", "frequency", "monetary",
        F.log1p(F.col("recency_days").cast("double")).alias("_r"),
        F.log1p(F.col("frequency").cast("double")).alias("_f"),
        (F.signum("monetary") * F.log1p(F.abs("monetary"))).alias("_m"))
    assembled = VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw").transform(feats)
    scaled = StandardScaler(inputCol="_raw", outputCol="features", withMean=True).fit(assembled) \
        .transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    clustered = model.transform(scaled).select("user_id", "recency_days", "frequency", "monetary",
                                               "cluster")
    names = SEGMENT_NAMES if k == len(SEGMENT_NAMES) else tuple(f"segment_{i + 1}" for i in range(k))
    # One row per cluster: rank clusters by average spend to name them.
    order = clustered.groupBy("cluster").agg(F.avg("monetary").alias("_avg"))
    from pyspark.sql import Window
    ranked = order.withColumn("_i", F.row_number().over(Window.orderBy("_avg", "cluster")) - 1)
    label = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("_i") + 1)
    labels = ranked.select("cluster", label.alias("segment"))
    return clustered.join(F.broadcast(labels), "cluster").select(
        "user_id", "recency_days", "frequency", "monetary", F.col("cluster").cast("int"), "segment")


def shared_members(members: DataFrame, member: str) -> DataFrame:
    """(first_kind, first_group, second_kind, second_group, shared): members that each two groups have in common.

    ``members`` has kind, name and ``member``, repeated or not.  Each group becomes
    one sketch of a fixed size while the rows are read, and groups are intersected
    by their sketches, so no member is ever paired with all of their groups.
    """
    sketches = stored(members.groupBy("kind", "name").agg(F.theta_sketch_agg(member, SKETCH_SIZE).alias("sketch")), "group-sketches")
    names = F.array_sort(F.collect_list(F.struct("kind", "name")))
    first = sketches.agg(names.alias("names")).select("names", F.posexplode("names").alias("at", "first"))
    pairs = first.select("first", F.explode(F.slice("names", F.col("at") + 2, F.size("names"))).alias("second"))
    one, other = (sketches.select(F.struct("kind", "name").alias(side), F.col("sketch").alias(f"{side}_sketch")) for side in ("first", "second"))
    both = F.theta_sketch_estimate(F.theta_intersection("first_sketch", "second_sketch"))
    return pairs.join(one, "first").join(other, "second").select(
        F.col("first.kind").alias("first_kind"), F.col("first.name").alias("first_group"),
        F.col("second.kind").alias("second_kind"), F.col("second.name").alias("second_group"), both.cast("double").alias("shared"))


def shared_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of buyers that any two campaigns, product categories or months have in common."""
    t = open_tables(spark, data_dir)
    rows = placed_rows(t.orders).filter(F.col("user_id").isNotNull())
    groups = {"campaign": F.col("campaign_id").cast("string"), "category": F.col("category"), "month": month_text("date")}
    members = (rows.join(t.products.select(F.col("id").alias("product_id"), "category"), "product_id", "left")
               .select("user_id", F.inline(F.array(*[F.struct(F.lit(kind).alias("kind"), name.alias("name")) for kind, name in groups.items()])))
               .filter("name is not null"))
    return shared_members(members, "user_id").withColumnRenamed("shared", "shared_buyers_estimate")
