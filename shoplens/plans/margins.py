"""Error margins of rates, with users as the unit that chance picks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.pricing import STANDARD_PRICING
from shoplens.operators.funnel import SHOPPING_STEPS, cumulative_reach, reached_name, step_flags
from shoplens.operators.sales import sales_groups
from shoplens.sources.tables import open_tables

NORMAL_95 = 1.96  # standard errors on either side that hold 95 % of a normal distribution


def ratio_margins(per_user: DataFrame, rates: dict[str, tuple[str, str]]) -> DataFrame:
    """(rate_name, rate, lower, upper) of each rate: the sum of one column over the sum of another, with 95 % margins.

    ``per_user`` has one row per user; ``rates`` names a part and a whole column
    for each rate.  A user's rows belong together, so margins taken over rows would
    be too narrow.  The spread of the rate over samples of users follows from five
    sums (its linear approximation), which takes one pass and no resampling.  A
    rate without a whole is NULL, and so are its margins.
    """
    def sums(part: str, whole: str) -> list:
        y, x = F.col(part).cast("double"), F.col(whole).cast("double")
        return [F.sum(v).alias(n) for n, v in {"y": y, "x": x, "yy": y * y, "xy": x * y, "xx": x * x}.items()]

    rows = F.array(*[F.struct(F.lit(name).alias("rate_name"), *sums(*columns)) for name, columns in rates.items()])
    rate = F.try_divide("y", "x")
    spread = F.greatest(F.col("yy") - 2 * F.col("rate") * F.col("xy") + F.col("rate") * F.col("rate") * F.col("xx"), F.lit(0.0))
    margin = F.try_divide(NORMAL_95 * F.sqrt(spread), F.abs("x"))
    return (per_user.agg(rows.alias("rows")).select(F.inline("rows")).withColumn("rate", rate).withColumn("margin", margin)
            .select("rate_name", "rate", (F.col("rate") - F.col("margin")).alias("lower"), (F.col("rate") + F.col("margin")).alias("upper")))


def rate_error_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """95 % margins of the funnel's step rates and of the campaigns' share of net sales."""
    t = open_tables(spark, data_dir)
    steps = [label for _, label in SHOPPING_STEPS]
    flags = step_flags(t.actions.filter(F.col("user_id").isNotNull()), [kind for kind, _ in SHOPPING_STEPS])
    reach = flags.select(*[reached.cast("int").alias(name) for name, reached in cumulative_reach(len(steps)).items()])
    funnel = ratio_margins(reach, {steps[i]: (reached_name(i), reached_name(i - 1)) for i in range(1, len(steps))})

    orders = t.orders.filter(F.col("user_id").isNotNull()).withColumn("in_campaign", F.col("campaign_id").isNotNull())
    net = F.coalesce(STANDARD_PRICING.unscale(F.col("net_scaled")).cast("double"), F.lit(0.0))
    spent = (sales_groups(orders, t.products, t.offers, keys=["user_id", "in_campaign"]).groupBy("user_id")
             .agg(F.sum(net).alias("net"), F.sum(F.when(F.col("in_campaign"), net).otherwise(0.0)).alias("campaign_net")))
    return funnel.unionByName(ratio_margins(spent, {"campaign_sales": ("campaign_net", "net")}))
