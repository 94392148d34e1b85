"""Laws the results obey whatever the data."""

from pyspark.sql import functions as F

from shoplens.plans import funnels, orders, sales


def test_funnel_counts_never_rise(spark, sf001):
    for job in (funnels.funnel_overall, funnels.funnel_ordered_steps):
        users = [r.users for r in job(spark, sf001).collect()]
        assert users == sorted(users, reverse=True)


def test_ordered_funnel_is_within_the_plain_funnel(spark, sf001):
    plain = {r.action_type: r.users for r in funnels.funnel_overall(spark, sf001).collect()}
    ordered = {r.action_type: r.users for r in funnels.funnel_ordered_steps(spark, sf001).collect()}
    assert all(ordered[k] <= plain[k] for k in plain)


def test_category_shares_sum_to_100(spark, sf001):
    shares = sales.sales_by_category(spark, sf001).agg(F.sum("percentage_contribution")).first()[0]
    assert abs(shares - 100) < 0.01 * 20


def test_retained_never_exceed_active(spark, sf001):
    for job in (orders.monthly_retention, orders.monthly_retention_calendar):
        assert job(spark, sf001).filter("next_month_users > this_month_users").count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(map(tuple, funnels.funnel_by_category(spark, sf001).collect()),
                                  key=lambda r: tuple(str(x) for x in r)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
