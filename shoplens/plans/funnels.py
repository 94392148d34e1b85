"""Shopping funnels: visit, click, add to cart, order.

A user reaches step k when they have rows of each of the first k action
types, at any time and in any order (``funnel_ordered_steps`` adds time
order).  Action types match exactly, so variants such as ``Click`` count for
nothing.  Segmented funnels leave out steps nobody reached; a segment fixed by
a visit (campaign, category) uses the visit rows only, and later steps look at
all of the user's rows.
"""

from __future__ import annotations

import datetime as dt

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.ages import AS_OF_DATE, age_band, age_years
from shoplens.functions.campaigns import CAMPAIGN, NO_CAMPAIGN_FUNNEL
from shoplens.functions.dates import utc_month
from shoplens.functions.numbers import percent
from shoplens.operators.funnel import (
    SHOPPING_STEPS,
    cumulative_reach,
    funnel_table,
    ordered_step_times,
    reached_name,
    step_flags,
)
from shoplens.sources.tables import ShopTables, open_tables

STEP_TYPES = [t for t, _ in SHOPPING_STEPS]
STEP_LABELS = [label for _, label in SHOPPING_STEPS]
VISIT = "website_visit"
CART = "add_to_cart"
ORDER = "order"


def _user_flags(actions: DataFrame) -> DataFrame:
    """Per non-NULL user, a flag per shopping step."""
    return step_flags(actions.filter(F.col("user_id").isNotNull()), STEP_TYPES)


def _known_user_flags(t: ShopTables, extra_cols: Sequence[str] = ()) -> DataFrame:
    shoppers = t.shoppers.select(F.col("id").alias("user_id"), *extra_cols)
    return _user_flags(t.actions).join(shoppers, "user_id")


def funnel_overall_of(actions: DataFrame) -> DataFrame:
    """The four-step funnel over an action log; always four rows.

    All NULL-user rows together are one visitor at step 1 and never count
    later.
    """
    flags = step_flags(actions, STEP_TYPES)
    reach_cols = cumulative_reach(len(STEP_TYPES), later_guard=F.col("user_id").isNotNull())
    reach = flags.select(*[c.alias(n) for n, c in reach_cols.items()])
    return funnel_table(reach, STEP_LABELS, keep_empty_steps=True)


def funnel_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users reaching each shopping step and the percent lost at each step."""
    return funnel_overall_of(open_tables(spark, data_dir).actions)


def funnel_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """The funnel per shopper gender (exact text, NULL a segment), known shoppers only."""
    t = open_tables(spark, data_dir)
    flags = _known_user_flags(t, ["gender"])
    reach = flags.select("gender", *[c.alias(n) for n, c in cumulative_reach(len(STEP_TYPES)).items()])
    return funnel_table(reach, STEP_LABELS, segments=["gender"])


def funnel_by_age_group(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF_DATE) -> DataFrame:
    """The funnel per age band on ``as_of``; minors and unknown ages form a NULL band."""
    t = open_tables(spark, data_dir)
    flags = _known_user_flags(t, [age_band(age_years("date_of_birth", as_of)).alias("age_group")])
    reach = flags.select("age_group", *[c.alias(n) for n, c in cumulative_reach(len(STEP_TYPES)).items()])
    return funnel_table(reach, STEP_LABELS, segments=["age_group"])


def funnel_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """The funnel split by whether a known shopper's visit came through a campaign.

    A user is in ``Campaign`` if a visit row has a campaign id and in
    ``Non_Campaign`` if a visit row has none; one user may be in both.
    """
    t = open_tables(spark, data_dir)
    visit = F.col("action_type") == F.lit(VISIT)
    flags = step_flags(
        t.actions.filter(F.col("user_id").isNotNull()), STEP_TYPES,
        extra_aggs=[F.bool_or(visit & F.col("campaign_id").isNotNull()).alias("_campaign"),
                    F.bool_or(visit & F.col("campaign_id").isNull()).alias("_no_campaign")])
    known = flags.join(t.shoppers.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    segment = F.explode(F.array_compact(F.array(
        F.when(F.col("_campaign"), F.lit(CAMPAIGN)),
        F.when(F.col("_no_campaign"), F.lit(NO_CAMPAIGN_FUNNEL)))))
    reach = known.select(segment.alias("campaign_type"),
                         *[c.alias(n) for n, c in cumulative_reach(len(STEP_TYPES)).items()])
    return funnel_table(reach, STEP_LABELS, segments=["campaign_type"])


def funnel_by_campaign_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The funnel for each campaign id, over users whose visit came through it."""
    t = open_tables(spark, data_dir)
    visit = F.col("action_type") == F.lit(VISIT)
    # A user's set of campaigns is bounded by the number of campaigns.
    flags = step_flags(
        t.actions.filter(F.col("user_id").isNotNull()), STEP_TYPES,
        extra_aggs=[F.collect_set(F.when(visit, F.col("campaign_id"))).alias("_campaigns")])
    reach = flags.select(F.explode("_campaigns").alias("campaign_id"),
                         *[c.alias(n) for n, c in cumulative_reach(len(STEP_TYPES)).items()])
    return funnel_table(reach, STEP_LABELS, segments=["campaign_id"])


def funnel_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The funnel per category of the products users visited.

    All NULL-user visits of a category together are one user at step 1.
    """
    t = open_tables(spark, data_dir)
    visits = (t.actions.filter((F.col("action_type") == F.lit(VISIT)) & F.col("product_id").isNotNull())
              .select("user_id", "product_id").distinct())
    products = t.products.select(F.col("id").alias("product_id"), "category")
    members = visits.join(products, "product_id").select("user_id", "category").distinct()
    flags = _user_flags(t.actions)
    joined = members.join(flags, "user_id", "left")
    reach_cols = cumulative_reach(len(STEP_TYPES), first=F.lit(True),
                                  later_guard=F.col("user_id").isNotNull())
    reach = joined.select("category", *[c.alias(n) for n, c in reach_cols.items()])
    return funnel_table(reach, STEP_LABELS, segments=["category"])


def custom_funnel(actions: DataFrame, steps: Sequence[str]) -> DataFrame:
    """A funnel over any list of action types (names output unchanged); one row per step."""
    flags = step_flags(actions.filter(F.col("user_id").isNotNull()), steps)
    reach = flags.select(*[c.alias(n) for n, c in cumulative_reach(len(steps)).items()])
    return funnel_table(reach, list(steps), keep_empty_steps=True, with_step_number=True)


# The steps of the custom funnel job: visit, add to cart, order (no click).
CUSTOM_STEPS = ("website_visit", "add_to_cart", "order")


def funnel_custom_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """A funnel over visit, add to cart and order, skipping the click."""
    return custom_funnel(open_tables(spark, data_dir).actions, CUSTOM_STEPS)


def funnel_ordered_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The funnel where each step happens no earlier than the step before it."""
    t = open_tables(spark, data_dir)
    timed = (t.actions.filter(F.col("user_id").isNotNull() & F.col("action_timestamp").isNotNull())
             .select("user_id", "action_type", F.col("action_timestamp").alias("ts")))
    times = ordered_step_times(timed, STEP_TYPES)
    reach = times.select(*[F.col(f"_t{i + 1}").isNotNull().alias(reached_name(i))
                           for i in range(len(STEP_TYPES))])
    return funnel_table(reach, STEP_LABELS, keep_empty_steps=True)


# Rank accuracy of the duration percentiles: a returned value's rank is
# within count / DURATION_ACCURACY of the exact one.
DURATION_ACCURACY = 10_000


def funnel_step_durations(spark: SparkSession, data_dir: str,
                          accuracy: int = DURATION_ACCURACY) -> DataFrame:
    """Per later step of the time-ordered funnel, how long users took to reach it.

    A user's time to step k is the gap between the earliest in-order times of
    steps k-1 and k (as in ``funnel_ordered_steps``), for users who reached
    step k in order.  Output per step: step_number, action_type, users and the
    median and 90th percentile of those gaps in seconds.  The percentiles are
    quantile sketches merged from partial aggregates, so a step's summary has
    a bounded size however many users reach it; an exact percentile would
    hold every distinct gap of a step in one buffer.
    """
    t = open_tables(spark, data_dir)
    timed = (t.actions.filter(F.col("user_id").isNotNull() & F.col("action_timestamp").isNotNull())
             .select("user_id", "action_type", F.col("action_timestamp").alias("ts")))
    times = ordered_step_times(timed, STEP_TYPES)
    gaps = F.array(*[
        F.struct(F.lit(i + 1).alias("step_number"),
                 F.lit(STEP_LABELS[i]).alias("action_type"),
                 (F.unix_micros(f"_t{i + 1}") - F.unix_micros(f"_t{i}")).alias("_micros"))
        for i in range(1, len(STEP_TYPES))])
    per_step = (times.select(F.inline(gaps)).filter(F.col("_micros").isNotNull())
                .groupBy("step_number", "action_type")
                .agg(F.count(F.lit(1)).alias("users"),
                     F.percentile_approx("_micros", [0.5, 0.9], accuracy).alias("_q")))
    return per_step.select(
        "step_number", "action_type", "users",
        (F.col("_q")[0] / F.lit(1_000_000.0)).alias("median_seconds"),
        (F.col("_q")[1] / F.lit(1_000_000.0)).alias("p90_seconds"))


def funnel_by_visit_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The funnel per calendar month, counting steps completed within the month."""
    t = open_tables(spark, data_dir)
    timed = (t.actions.filter(F.col("user_id").isNotNull() & F.col("action_timestamp").isNotNull())
             .withColumn("month", utc_month("action_timestamp")))
    flags = step_flags(timed, STEP_TYPES, keys=("user_id", "month"))
    reach = flags.select("month", *[c.alias(n) for n, c in cumulative_reach(len(STEP_TYPES)).items()])
    return funnel_table(reach, STEP_LABELS, segments=["month"], keep_empty_steps=True,
                        drop_empty_segments=True)


def cart_abandonment_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, users who carted its products and how many never ordered from it."""
    t = open_tables(spark, data_dir)
    typ = F.col("action_type")
    per_product = (t.actions
                   .filter(F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
                           & typ.isin(CART, ORDER))
                   .groupBy("user_id", "product_id")
                   .agg(F.bool_or(typ == F.lit(CART)).alias("_carted"),
                        F.bool_or(typ == F.lit(ORDER)).alias("_ordered")))
    products = t.products.select(F.col("id").alias("product_id"), "category")
    per_category = (per_product.join(products, "product_id")
                    .groupBy("user_id", "category")
                    .agg(F.bool_or("_carted").alias("_carted"), F.bool_or("_ordered").alias("_ordered")))
    counts = (per_category.groupBy("category")
              .agg(F.count_if("_carted").alias("carted_users"),
                   F.count_if(F.col("_carted") & ~F.col("_ordered")).alias("abandoned_users"))
              .filter(F.col("carted_users") > 0))
    return counts.withColumn("abandonment_rate",
                             percent("abandoned_users", "carted_users").cast("double"))


def product_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, distinct visitors and how many of them ordered that same product."""
    t = open_tables(spark, data_dir)
    typ = F.col("action_type")
    per_user = (t.actions
                .filter(F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
                        & typ.isin(VISIT, ORDER))
                .groupBy("product_id", "user_id")
                .agg(F.bool_or(typ == F.lit(VISIT)).alias("_visited"),
                     F.bool_or(typ == F.lit(ORDER)).alias("_ordered")))
    counts = (per_user.groupBy("product_id")
              .agg(F.count_if("_visited").alias("visitors"),
                   F.count_if(F.col("_visited") & F.col("_ordered")).alias("buyers"))
              .filter(F.col("visitors") > 0))
    return counts.withColumn("conversion_rate", percent("buyers", "visitors").cast("double"))


def time_to_first_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the first visit, the first order at or after it and the seconds between."""
    t = open_tables(spark, data_dir)
    timed = (t.actions.filter(F.col("user_id").isNotNull() & F.col("action_timestamp").isNotNull())
             .select("user_id", "action_type", F.col("action_timestamp").alias("ts")))
    times = ordered_step_times(timed, [VISIT, ORDER]).filter(F.col("_t2").isNotNull())
    seconds = F.floor((F.unix_micros("_t2") - F.unix_micros("_t1")) / F.lit(1_000_000)).cast("bigint")
    return times.select("user_id", F.col("_t1").alias("first_visit_at"),
                        F.col("_t2").alias("first_order_at"), seconds.alias("seconds_to_order"))


__all__ = [
    "funnel_overall", "funnel_by_gender", "funnel_by_age_group", "funnel_by_campaign",
    "funnel_by_campaign_id", "funnel_by_category", "funnel_custom_steps", "funnel_ordered_steps",
    "funnel_by_visit_month", "cart_abandonment_by_category", "product_conversion_rates",
    "time_to_first_order", "funnel_overall_of", "custom_funnel",
]
