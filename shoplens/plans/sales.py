"""Net sales of placed orders and their breakdowns.

Sales rows are order rows with status exactly ``placed`` whose product is in
the catalog and whose offer is a known offer (rows with a NULL or unknown
offer are dropped, except where a job says it keeps them at full price).
Net amounts follow ``shoplens.functions.pricing``; every total is an exact
decimal sum rounded half away from zero to cents, and shares and changes are
computed from those rounded totals.

All jobs go through ``sales_groups``, which sums the fact rows per product,
offer and the job's order-side keys before joining the dimensions.
"""

from __future__ import annotations

import datetime as dt

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.ages import AS_OF_DATE, age_band, age_years
from shoplens.functions.campaigns import campaign_label
from shoplens.functions.dates import month_text
from shoplens.functions.numbers import CENTS, change_percent, money_per, to_double
from shoplens.functions.pricing import EXACT_THIRDS_PRICING, STANDARD_PRICING, OfferPricing
from shoplens.operators.ranking import group_extremes, top_n_per_group
from shoplens.operators.sales import net_total, net_total_or_zero, placed_rows, sales_groups
from shoplens.operators.series import period_change, share_of_total
from shoplens.sources.sinks import read_back, write_parquet
from shoplens.sources.tables import ShopTables, open_tables


def calendar_dates(t: ShopTables) -> DataFrame:
    """Valid calendar days, one row each."""
    return t.calendar.filter(F.col("date").isNotNull()).select("date").distinct()


def on_calendar_days(orders: DataFrame, t: ShopTables) -> DataFrame:
    """Order rows whose valid date is a calendar day."""
    return orders.join(calendar_dates(t), "date", "left_semi")


def _groups(t: ShopTables, orders: DataFrame | None = None, keys: Sequence[str] = (),
            product_cols: Sequence[str] = (), pricing: OfferPricing = STANDARD_PRICING,
            keep_offerless: bool = False) -> DataFrame:
    return sales_groups(t.orders if orders is None else orders, t.products, t.offers,
                        keys=keys, product_cols=product_cols, pricing=pricing,
                        keep_offerless=keep_offerless)


def _money(c: Column | str) -> Column:
    return to_double(c)


def _with_share(totals: DataFrame, out: str, within: Sequence[str] = ()) -> DataFrame:
    return share_of_total(totals, "total_sales", out, within).withColumns(
        {"total_sales": _money("total_sales"), out: to_double(out)})


def sales_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net sales with and without a campaign and each side's percent of the total."""
    t = open_tables(spark, data_dir)
    orders = t.orders.withColumn("campaign_type", campaign_label())
    totals = (_groups(t, orders, keys=["campaign_type"])
              .groupBy("campaign_type").agg(net_total().alias("total_sales")))
    return _with_share(totals, "percentage_sales").select("campaign_type", "total_sales", "percentage_sales")


def category_sales_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, campaign and non-campaign net sales side by side.

    Keeps rows with no known offer at full price and prices
    Buy_two_get_one_free at exactly two thirds.
    """
    t = open_tables(spark, data_dir)
    orders = t.orders.withColumn("_campaign", F.col("campaign_id").isNotNull())
    groups = _groups(t, orders, keys=["_campaign"], product_cols=["category"],
                     pricing=EXACT_THIRDS_PRICING, keep_offerless=True)
    camp = F.col("_campaign")
    return groups.groupBy("category").agg(
        _money(net_total_or_zero(EXACT_THIRDS_PRICING, F.when(camp, F.col("net_scaled")))).alias("campaign_sales"),
        _money(net_total_or_zero(EXACT_THIRDS_PRICING, F.when(~camp, F.col("net_scaled")))).alias("non_campaign_sales"))


def _shopper_attributes(t: ShopTables, cols: Sequence[Column]) -> DataFrame:
    return t.shoppers.select(F.col("id").alias("user_id"), *cols)


def sales_by_age_group(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF_DATE) -> DataFrame:
    """Net sales of known shoppers per age band on ``as_of``; ages outside 18-60 and unknown count as 60+."""
    t = open_tables(spark, data_dir)
    bands = _shopper_attributes(t, [age_band(age_years("date_of_birth", as_of), fallback="60+").alias("age_group")])
    totals = (_groups(t, keys=["user_id"]).join(bands, "user_id")
              .groupBy("age_group").agg(net_total().alias("total_sales")))
    return _with_share(totals, "sales_contribution_percentage").select(
        "age_group", "total_sales", "sales_contribution_percentage")


def sales_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net sales of known shoppers per gender, their share and distinct buyers."""
    t = open_tables(spark, data_dir)
    genders = _shopper_attributes(t, [F.col("gender")])
    totals = (_groups(t, keys=["user_id"]).join(genders, "user_id")
              .groupBy("gender").agg(net_total().alias("total_sales"),
                                     F.count_distinct("user_id").alias("buyers")))
    return _with_share(totals, "sales_share").select("gender", "total_sales", "sales_share", "buyers")


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net sales per product category and its percent of all net sales."""
    t = open_tables(spark, data_dir)
    totals = (_groups(t, product_cols=["category"])
              .groupBy("category").agg(net_total().alias("total_sales")))
    return _with_share(totals, "percentage_contribution").select(
        "category", "total_sales", "percentage_contribution")


def sales_by_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net sales per offer name used by at least one sales row, and its share."""
    t = open_tables(spark, data_dir)
    totals = _groups(t).groupBy("offer_name").agg(net_total().alias("total_sales"))
    return _with_share(totals, "sales_contribution").select("offer_name", "total_sales", "sales_contribution")


def _calendar_month_orders(t: ShopTables, name: str = "month") -> DataFrame:
    return on_calendar_days(t.orders, t).withColumn(name, month_text("date"))


def monthly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net sales per calendar month and category, for orders dated on a calendar day."""
    t = open_tables(spark, data_dir)
    groups = _groups(t, _calendar_month_orders(t, "month_name"), keys=["month_name"],
                     product_cols=["category"])
    return (groups.groupBy("month_name", "category")
            .agg(_money(net_total()).alias("total_sales")))


def _name_totals(t: ShopTables) -> DataFrame:
    """Net sales per category and product name (ids sharing a name merge)."""
    return (_groups(t, product_cols=["category", "name"])
            .groupBy("category", F.col("name").alias("product_name"))
            .agg(net_total().alias("total_sales")))


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, the product names whose net sales rank first or second, ties kept."""
    t = open_tables(spark, data_dir)
    ranked = top_n_per_group(_name_totals(t), ["category"],
                             [F.col("total_sales").desc_nulls_last()], 2, method="rank")
    return ranked.select("category", "product_name", _money("total_sales").alias("total_sales"))


def best_worst_product_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, the product names with the highest and the lowest net sales."""
    t = open_tables(spark, data_dir)
    return group_extremes(_name_totals(t), ["category"], "product_name", "total_sales",
                          "most_sales_product", "least_sales_product")


def monthly_sales_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net sales per calendar month, the previous month with sales and the percent change."""
    t = open_tables(spark, data_dir)
    monthly = (_groups(t, _calendar_month_orders(t, "month_name"), keys=["month_name"])
               .groupBy("month_name").agg(net_total().alias("this_month_sales")))
    changed = period_change(monthly, "month_name", "this_month_sales", "prev_month_sales",
                            "mom_change_percentage")
    return changed.select("month_name", *[_money(c).alias(c) for c in
                                          ("this_month_sales", "prev_month_sales", "mom_change_percentage")])


def top_n_products_by_category(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n best-selling products per category by net sales, products kept apart by id."""
    t = open_tables(spark, data_dir)
    totals = (_groups(t, keys=["product_id"], product_cols=["category", "name"])
              .groupBy("category", "product_id", F.col("name").alias("product_name"))
              .agg(net_total().alias("total_sales")))
    ranked = top_n_per_group(totals, ["category"],
                             [F.col("total_sales").desc_nulls_last(), F.col("product_id")], n,
                             rank_col="sales_rank")
    return ranked.select("category", F.col("sales_rank").cast("int"), "product_id", "product_name",
                         _money("total_sales").alias("total_sales"))


LEVELS = {0: "category_month", 1: "category", 3: "total"}


def sales_rollup_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net sales per category and month, category subtotals and a grand total."""
    t = open_tables(spark, data_dir)
    orders = t.orders.withColumn("month", month_text("date"))
    groups = _groups(t, orders, keys=["month"], product_cols=["category"])
    rolled = groups.rollup("category", "month").agg(
        net_total().alias("total_sales"), F.sum("sales_rows").alias("sales_rows"),
        F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, LEVELS[0]).when(F.col("_gid") == 1, LEVELS[1]).otherwise(LEVELS[3])
    return rolled.select(level.alias("level"), "category", "month",
                         _money("total_sales").alias("total_sales"),
                         F.col("sales_rows").cast("bigint"))


# Offer kinds of the per-category pivot: result column and exact offer name.
PIVOT_OFFERS = (
    ("half_off_sales", "50%_off"),
    ("bogo_sales", "Buy_one_get_one_free"),
    ("flat_500_sales", "500_off"),
    ("discount_25_sales", "25%_discount"),
    ("b2g1_sales", "Buy_two_get_one_free"),
)


def offer_category_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, net sales in one column per offer kind, orders without a known offer included."""
    t = open_tables(spark, data_dir)
    groups = _groups(t, product_cols=["category"], keep_offerless=True)
    name = F.col("offer_name")
    named = [n for _, n in PIVOT_OFFERS]
    cols = [_money(net_total_or_zero(value=F.when(name == F.lit(offer), F.col("net_scaled")))).alias(col)
            for col, offer in PIVOT_OFFERS]
    cols.append(_money(net_total_or_zero(
        value=F.when(name.isNotNull() & ~name.isin(named), F.col("net_scaled")))).alias("other_offer_sales"))
    cols.append(_money(net_total_or_zero(value=F.when(name.isNull(), F.col("net_scaled")))).alias("no_offer_sales"))
    return groups.groupBy("category").agg(*cols)


def top_customers(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The n users with the highest net sales of placed orders (a top-k report)."""
    t = open_tables(spark, data_dir)
    orders = t.orders.filter(F.col("user_id").isNotNull())
    per_user = (_groups(t, orders, keys=["user_id", "order_id"])
                .groupBy("user_id").agg(net_total().alias("total_sales"),
                                        F.count_distinct("order_id").alias("orders"))
                .filter(F.col("total_sales").isNotNull()))
    top = per_user.orderBy(F.col("total_sales").desc(), F.col("user_id")).limit(n)
    w = Window.orderBy(F.col("total_sales").desc(), F.col("user_id"))
    return top.select(F.row_number().over(w).cast("int").alias("sales_rank"), "user_id",
                      _money("total_sales").alias("total_sales"), "orders")


def daily_sales_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net sales, sales rows and orders for every calendar day, zero on days without sales."""
    t = open_tables(spark, data_dir)
    orders = t.orders.filter(F.col("date").isNotNull())
    daily = (_groups(t, orders, keys=["date", "order_id"])
             .groupBy("date").agg(net_total().alias("net_sales"),
                                  F.sum("sales_rows").alias("sales_rows"),
                                  F.count_distinct("order_id").alias("orders")))
    days = calendar_dates(t)
    filled = days.join(daily, "date", "left")
    return filled.select(
        F.col("date").alias("day"),
        _money(F.coalesce("net_sales", F.lit(0).cast(CENTS))).alias("net_sales"),
        F.coalesce(F.col("sales_rows"), F.lit(0)).cast("bigint").alias("sales_rows"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"))


def rolling_28_day_sales(spark: SparkSession, data_dir: str, days: int = 28) -> DataFrame:
    """Per calendar day, its net sales and the net sales of the ``days`` days ending on it.

    The window runs over one row per day of the time span, so a single
    ordered window is cheap whatever the number of order rows.
    """
    t = open_tables(spark, data_dir)
    daily = (_groups(t, t.orders.filter(F.col("date").isNotNull()), keys=["date"])
             .groupBy("date").agg(F.sum("net_scaled").alias("_net")))
    cal = calendar_dates(t).withColumn("_calendar", F.lit(True))
    series = daily.join(cal, "date", "full")
    day_number = F.datediff(F.col("date"), F.lit("1970-01-01").cast("date"))
    w = Window.orderBy(day_number).rangeBetween(-(days - 1), 0)
    p = STANDARD_PRICING
    rolled = series.withColumn("_rolling", F.sum("_net").over(w)).filter(F.col("_calendar"))
    zero = F.lit(0).cast(CENTS)
    return rolled.select(
        F.col("date").alias("day"),
        _money(F.coalesce(F.round(p.unscale(F.col("_net")), 2), zero)).alias("daily_sales"),
        _money(F.coalesce(F.round(p.unscale(F.col("_rolling")), 2), zero)).alias("rolling_28_day_sales"))


def campaign_window_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign, net sales of its orders inside and outside its date window, and buyers."""
    t = open_tables(spark, data_dir)
    campaigns = t.campaigns.select(F.col("id").alias("campaign_id"), "campaign_name",
                                   "start_date", "end_date")
    orders = t.orders.filter(F.col("campaign_id").isNotNull())
    groups = _groups(t, orders, keys=["campaign_id", "date", "user_id"])
    windows = campaigns.select("campaign_id", "start_date", "end_date")
    d = F.col("date")
    inside = (d.isNotNull() & (F.col("start_date").isNull() | (d >= F.col("start_date")))
              & (F.col("end_date").isNull() | (d <= F.col("end_date"))))
    per_campaign = (groups.join(windows, "campaign_id")
                    .withColumn("_in", inside)
                    .groupBy("campaign_id")
                    .agg(net_total_or_zero(value=F.when(F.col("_in"), F.col("net_scaled"))).alias("_in_sales"),
                         net_total_or_zero(value=F.when(~F.col("_in"), F.col("net_scaled"))).alias("_out_sales"),
                         F.count_distinct("user_id").alias("buyers")))
    zero = F.lit(0).cast(CENTS)
    return campaigns.join(per_campaign, "campaign_id", "left").select(
        "campaign_id", "campaign_name",
        _money(F.coalesce("_in_sales", zero)).alias("in_window_sales"),
        _money(F.coalesce("_out_sales", zero)).alias("out_window_sales"),
        F.coalesce(F.col("buyers"), F.lit(0)).cast("bigint").alias("buyers"))


def campaign_uplift_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign and category, the shop's net sales during the campaign and in the equally long time before.

    All sales count, with or without a campaign of their own.  They are summed
    per day and category first; each campaign lists its days, so that the join
    is one on equal days.
    """
    t = open_tables(spark, data_dir)
    start, end = F.col("start_date"), F.col("end_date")
    length = F.datediff(end, start) + 1
    days = (t.campaigns.filter(start <= end)
            .select(F.col("id").alias("campaign_id"), start, F.explode(F.sequence(F.date_sub(start, length), end)).alias("date"))
            .select("campaign_id", "date", (F.col("date") >= start).alias("_during")))
    daily = (_groups(t, t.orders.filter(F.col("date").isNotNull()), keys=["date"], product_cols=["category"])
             .groupBy("date", "category").agg(F.sum("net_scaled").alias("net_scaled")))
    sums = daily.join(days, "date").groupBy("campaign_id", "category").agg(
        net_total_or_zero(value=F.when(F.col("_during"), F.col("net_scaled"))).alias("_window"),
        net_total_or_zero(value=F.when(~F.col("_during"), F.col("net_scaled"))).alias("_before"))
    return sums.select("campaign_id", "category", _money("_window").alias("window_sales"), _money("_before").alias("before_sales"),
                       F.when(F.col("_before") > 0, change_percent("_window", "_before")).alias("uplift_percentage"))


def category_share_within_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and category, net sales and the category's percent of the month."""
    t = open_tables(spark, data_dir)
    totals = (_groups(t, _calendar_month_orders(t), keys=["month"], product_cols=["category"])
              .groupBy("month", "category").agg(net_total().alias("total_sales")))
    return _with_share(totals, "month_share", within=["month"]).select(
        "month", "category", "total_sales", "month_share")


def yearly_sales_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net sales per year, the previous year's sales and the percent change."""
    t = open_tables(spark, data_dir)
    orders = t.orders.filter(F.col("date").isNotNull()).withColumn("year", F.year("date"))
    yearly = _groups(t, orders, keys=["year"]).groupBy("year").agg(net_total().alias("total_sales"))
    w = Window.orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("total_sales").over(w))
    with_prev = yearly.withColumn("prev_year_sales", prev)
    return with_prev.select(
        F.col("year").cast("int"), _money("total_sales").alias("total_sales"),
        _money("prev_year_sales").alias("prev_year_sales"),
        to_double(change_percent("total_sales", "prev_year_sales")).alias("change_percentage"))


def average_order_value_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, net sales, distinct orders and net sales per order."""
    t = open_tables(spark, data_dir)
    monthly = (_groups(t, _calendar_month_orders(t), keys=["month", "order_id"])
               .groupBy("month").agg(net_total().alias("net_sales"),
                                     F.count_distinct("order_id").alias("orders")))
    return monthly.select("month", _money("net_sales").alias("net_sales"), "orders",
                          money_per("net_sales", "orders").alias("avg_order_value"))


def priced_lines(t: ShopTables, pricing: OfferPricing = STANDARD_PRICING) -> DataFrame:
    """Every placed order line with a catalog product, priced; offers may be missing."""
    products = t.products.select(F.col("id").alias("product_id"), "category",
                                 F.col("name").alias("product_name"), "price")
    offers = t.offers.select(F.col("id").alias("offer_id"), "offer_name")
    lines = placed_rows(t.orders).join(products, "product_id").join(offers, "offer_id", "left")
    q, p = F.col("quantity"), F.col("price")
    from shoplens.functions.pricing import gross_amount
    return lines.select(
        "order_id", "user_id", "product_id", F.col("date").alias("day"), "category", "product_name",
        "offer_name", "campaign_id", "quantity", "price",
        gross_amount(q, p).alias("gross_amount"),
        pricing.net_amount(q, p, F.col("offer_name")).alias("net_amount"))


PRICED_LINE_COLUMNS = ["order_id", "user_id", "product_id", "day", "category", "product_name",
                       "offer_name", "campaign_id", "quantity", "price", "gross_amount", "net_amount"]


def write_priced_order_lines(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write the priced lines as Parquet partitioned by order month and return the table."""
    lines = priced_lines(open_tables(spark, data_dir)).withColumn("order_month", month_text("day"))
    write_parquet(lines, output_dir, partition_by=["order_month"])
    return read_back(spark, output_dir, PRICED_LINE_COLUMNS)


def priced_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every placed order line with its product, offer and exact net amount, written as a table."""
    from shoplens.session import job_folder
    return write_priced_order_lines(spark, data_dir, job_folder(spark, "priced_order_lines"))


def approx_net_amount_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the net amount of a sales line per category.

    ``percentile_approx`` keeps a bounded summary per category and task, so
    its rank error is at most n / ``accuracy`` rows.
    """
    t = open_tables(spark, data_dir)
    lines = priced_lines(t).filter(F.col("offer_name").isNotNull() & F.col("net_amount").isNotNull())
    q = F.percentile_approx(F.col("net_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = lines.groupBy("category").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
    return agg.select("category", "n_rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
