"""Physical plans: single scans, pushed filters, pruned columns, no Python or Cartesian steps."""

import contextlib
import io
import re

import pytest

from shoplens.plans import activity, customers, funnels, orders, quality, sales


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


BATCH_JOBS = [funnels.funnel_overall, funnels.funnel_by_category, funnels.funnel_ordered_steps,
              funnels.funnel_step_durations, orders.cancellation_by_category_and_offer,
              sales.sales_by_category, sales.top_products_by_category, sales.rolling_28_day_sales,
              sales.campaign_window_sales, orders.order_frequency, orders.monthly_retention,
              orders.monthly_status_rates, customers.customer_summary, activity.daily_action_counts,
              quality.orphan_references]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_or_cartesian_steps(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_funnel_reads_the_log_once_with_two_columns(spark, sf001):
    text = plan_text(funnels.funnel_overall(spark, sf001))
    scans = re.findall(r"^\(\d+\) Scan parquet", text, flags=re.M)
    assert len(scans) == 1
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert sorted(c.split(":")[0] for c in schema.split(",")) == ["action_type", "user_id"]
    assert "In(action_type" in text  # the step filter reaches the scan


def test_sales_push_status_filter_into_scan(spark, sf001):
    text = plan_text(sales.sales_by_category(spark, sf001))
    assert "EqualTo(status,placed)" in text
    order_scan = [line for line in text.splitlines() if line.startswith("ReadSchema:") and "status" in line]
    assert order_scan and all("date" not in line and "user_id" not in line for line in order_scan)


def test_sales_sum_fact_rows_before_any_join(spark, sf001):
    text = plan_text(sales.sales_by_category(spark, sf001))
    # The fact rows are summed per product and offer map-side before the joins.
    assert "partial_sum(quantity" in text
    assert "partial_count(quantity" in text
