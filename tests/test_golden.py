"""The analyses on a tiny hand-checked shop."""

import pytest

from shoplens.plans import funnels, orders, sales
from tests.compare import same_value
from tests.shop_fixture import EXPECTED, write_shop

JOBS = {
    "funnel_overall": funnels.funnel_overall,
    "funnel_by_gender": funnels.funnel_by_gender,
    "funnel_by_age_group": funnels.funnel_by_age_group,
    "funnel_by_campaign": funnels.funnel_by_campaign,
    "funnel_by_category": funnels.funnel_by_category,
    "sales_by_campaign": sales.sales_by_campaign,
    "category_sales_by_campaign": sales.category_sales_by_campaign,
    "sales_by_age_group": sales.sales_by_age_group,
    "order_frequency": orders.order_frequency,
    "monthly_category_sales": sales.monthly_category_sales,
    "sales_by_category": sales.sales_by_category,
    "top_products_by_category": sales.top_products_by_category,
    "best_worst_product_by_category": sales.best_worst_product_by_category,
    "monthly_sales_change": sales.monthly_sales_change,
    "monthly_status_rates": orders.monthly_status_rates,
    "monthly_category_cancellation": orders.monthly_category_cancellation,
    "monthly_cancellation_change": orders.monthly_cancellation_change,
    "sales_by_offer": sales.sales_by_offer,
    "monthly_retention": orders.monthly_retention,
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return write_shop(spark, str(tmp_path_factory.mktemp("shop")))


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_hand_checked_results(spark, shop, name):
    got = [tuple(r) for r in JOBS[name](spark, shop).collect()]
    want = EXPECTED[name]
    assert len(got) == len(want), got
    for g, w in zip(sorted(got, key=_key), sorted(want, key=_key)):
        assert all(same_value(a, b) for a, b in zip(g, w)), (g, w)


def test_ordered_results_come_back_in_order(spark, shop):
    labels = [r[0] for r in orders.order_frequency(spark, shop).collect()]
    assert labels == sorted(labels)
    months = [r[0] for r in orders.monthly_status_rates(spark, shop).collect()]
    assert months == sorted(months)
