"""Batch entry point: clean the raw tables, run every analysis, write each result.

The cleaned tables are written once and every analysis then reads them, so
text dates are parsed a single time.  Several analyses run at a time, so that
one's last tasks leave no cores idle.  Each result goes to its own folder
under ``{output_dir}/results``.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans import activity, customers, funnels, orders, sales
from shoplens.plans.cleaning import clean_all
from shoplens.session import job_folder
from shoplens.sources.sinks import write_parquet
from shoplens.sources.tables import ShopTables

ANALYSES_AT_ONCE = 6

# The analyses the report runs; each result's folder has the function's name.
ANALYSES: dict[str, Callable[[SparkSession, object], DataFrame]] = {job.__name__: job for job in (
    funnels.funnel_overall, funnels.funnel_by_gender, funnels.funnel_by_age_group, funnels.funnel_by_campaign,
    funnels.funnel_by_category, funnels.funnel_custom_steps, funnels.funnel_ordered_steps, funnels.funnel_step_durations,
    funnels.funnel_by_visit_month, funnels.funnel_by_campaign_id, funnels.cart_abandonment_by_category,
    funnels.product_conversion_rates, funnels.time_to_first_order,
    sales.sales_by_campaign, sales.category_sales_by_campaign, sales.sales_by_age_group, sales.sales_by_gender,
    sales.sales_by_category, sales.sales_by_offer, sales.monthly_category_sales, sales.top_products_by_category,
    sales.best_worst_product_by_category, sales.monthly_sales_change, sales.top_n_products_by_category,
    sales.sales_rollup_category_month, sales.offer_category_pivot, sales.top_customers, sales.daily_sales_filled,
    sales.rolling_28_day_sales, sales.campaign_window_sales, sales.campaign_uplift_by_category,
    sales.category_share_within_month, sales.yearly_sales_change,
    sales.average_order_value_by_month,
    orders.order_frequency, orders.order_gaps, orders.monthly_status_rates, orders.monthly_status_rates_plain,
    orders.monthly_category_cancellation, orders.monthly_cancellation_change, orders.monthly_retention,
    orders.monthly_retention_calendar, orders.cohort_retention_matrix, orders.new_vs_returning_buyers_by_month,
    orders.cancellation_rate_by_offer, orders.cancellation_by_category_and_offer, orders.repeat_purchase_rate_by_age_group,
    activity.monthly_active_users, customers.customer_summary,
)}


def write_full_report(spark: SparkSession, data_dir: str, output_dir: str, strict: bool = False) -> DataFrame:
    """Clean into ``{output_dir}/cleaned``, run ``ANALYSES`` and write each to ``results/{name}``.

    Returns one row per analysis with its folder and row count.
    """
    base = output_dir.rstrip("/")
    cleaned = clean_all(spark, data_dir, f"{base}/cleaned", strict)
    tables = ShopTables(spark, data_dir, cleaned_dir=cleaned)
    with ThreadPoolExecutor(ANALYSES_AT_ONCE) as pool:
        written = list(pool.map(lambda item: (item[0], write_parquet(item[1](spark, tables), f"{base}/results/{item[0]}")),
                                ANALYSES.items()))
    listing = spark.createDataFrame(written, "analysis string, path string")
    counts = None
    for name, path in written:
        c = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).withColumn("analysis", F.lit(name))
        counts = c if counts is None else counts.unionByName(c)
    return listing.join(counts, "analysis").select("analysis", "path", "rows")


def full_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole report into a new folder and list what it wrote."""
    return write_full_report(spark, data_dir, job_folder(spark, "full_analysis_report"))
