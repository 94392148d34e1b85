"""Queries without a reference statement: checked by brute force or by their error bounds."""

import datetime as dt
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoplens.operators.components import connected_components, linked_memberships
from shoplens.plans import activity, affinity, customers, models, sales, warehouse
from shoplens.sources.schemas import RAW_SCHEMAS
from shoplens.sources.tables import ShopTables


def _union_find_components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_group = {}
    for g, m in pairs:
        by_group.setdefault(g, set()).add(m)
    for members in by_group.values():
        members = sorted(members)
        if len(members) < 2:
            continue
        for m in members[1:]:
            parent[find(m)] = find(members[0])
    comps = {}
    for m in parent:
        comps.setdefault(find(m), []).append(m)
    return {m: (min(c), len(c)) for c in comps.values() for m in c}


def test_components_match_union_find_on_made_up_graph(spark):
    # Made-up orders: two chains, a lone product, a repeated row and a NULL product.
    rows = [(1, 10), (1, 11), (2, 11), (2, 12), (3, 20), (3, 21), (3, 21), (4, 30), (5, None), (5, 40),
            (6, 12), (6, 13), (7, 50)]
    df = spark.createDataFrame(rows, "order_id long, product_id long")
    got = {r.product_id: (r.component_id, r.component_size)
           for r in connected_components(linked_memberships(df, "order_id", "product_id"),
                                         "order_id", "product_id").collect()}
    want = _union_find_components([(g, m) for g, m in rows if m is not None])
    assert got == want


def test_long_chain_of_orders_is_one_component(spark):
    # Made-up orders, each sharing one product with the next, with ids that are out of order along the chain.
    ids = [(i * 379) % 1009 for i in range(1001)]
    rows = [(i, p) for i in range(1000) for p in (ids[i], ids[i + 1])]
    df = spark.createDataFrame(rows, "order_id long, product_id long")
    got = connected_components(df, "order_id", "product_id").collect()
    assert len(got) == 1001
    assert {(r.component_id, r.component_size) for r in got} == {(min(ids), 1001)}


def test_components_match_union_find_on_orders(spark, data_root):
    t = pq.read_table(f"{data_root}/sf0.001/order_rows.parquet", columns=["order_id", "product_id"]).to_pylist()
    want = _union_find_components([(r["order_id"], r["product_id"]) for r in t if r["product_id"] is not None])
    got = {r.product_id: (r.component_id, r.component_size)
           for r in affinity.product_affinity_components(spark, f"{data_root}/sf0.001").collect()}
    assert got == want


def test_approx_daily_visitors_within_five_percent(spark, sf001):
    t = ShopTables(spark, sf001)
    exact = (t.actions.filter((F.col("action_type") == "website_visit") & F.col("user_id").isNotNull()
                              & F.col("action_timestamp").isNotNull())
             .groupBy(F.to_date("action_timestamp").alias("day")).agg(F.count_distinct("user_id").alias("n")))
    est = activity.approx_daily_visitors(spark, sf001)
    joined = exact.join(est, "day", "full")
    assert joined.filter(F.col("n").isNull() | F.col("visitors_estimate").isNull()).count() == 0
    assert joined.filter(F.abs(F.col("visitors_estimate") - F.col("n")) > 0.05 * F.col("n")).count() == 0


def test_top_viewed_products_bounds(spark, sf001):
    t = ShopTables(spark, sf001)
    views = t.actions.filter((F.col("action_type") == "website_visit") & F.col("product_id").isNotNull())
    total = views.count()
    counts = {r.product_id: r["count"] for r in views.groupBy("product_id").count().collect()}
    got = {r.product_id: r.views_estimate for r in activity.approx_top_viewed_products(spark, sf001).collect()}
    assert all(p in got for p, c in counts.items() if c >= 0.01 * total)
    assert all(counts[p] >= 0.005 * total for p in got)
    assert all(abs(got[p] - counts[p]) <= 0.01 * counts[p] for p in got)


def test_net_amount_quantiles_within_rank_bound(spark, sf001):
    t = ShopTables(spark, sf001)
    lines = sales.priced_lines(t).filter(F.col("offer_name").isNotNull() & F.col("net_amount").isNotNull())
    values = {}
    for r in lines.select("category", F.col("net_amount").cast("double").alias("v")).collect():
        values.setdefault(r.category, []).append(r.v)
    for r in sales.approx_net_amount_quantiles(spark, sf001).collect():
        vs = sorted(values[r.category])
        n = len(vs)
        assert r.n_rows == n
        slack = max(1, math.floor(0.01 * n))
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(vs) if v == got]
            assert positions and min(abs(p - target) for p in positions) <= slack


@pytest.fixture(scope="module")
def sf01(data_root):
    return f"{data_root}/sf0.1"


def test_cancellation_model_beats_bar_on_holdout(spark, sf01, tmp_path):
    t = ShopTables(spark, sf01)
    examples = models.cancellation_examples(t)
    model = models.train_cancellation_model(examples, str(tmp_path / "cancel"))
    holdout = examples.filter(F.pmod("order_id", F.lit(5)) == 0)
    scored = model.transform(holdout).select("label", models._probability().alias("p"))
    assert holdout.count() >= 20_000
    assert models.roc_auc(scored, "p", "label") >= 0.57


def test_propensity_model_beats_bar_on_holdout(spark, sf01, tmp_path):
    t = ShopTables(spark, sf01)
    examples = models.propensity_examples(t)
    model = models.train_propensity_model(examples, str(tmp_path / "propensity"))
    holdout = examples.filter(F.pmod("user_id", F.lit(5)) == 0)
    scored = model.transform(holdout).select("label", models._probability().alias("p"))
    assert holdout.count() >= 2_000
    assert models.roc_auc(scored, "p", "label") >= 0.85


def test_return_model_beats_chance_and_knows_nothing_later(spark, data_root):
    t = ShopTables(spark, f"{data_root}/sf0.1")
    labels = models.return_examples(t).select("user_id", "label")
    scored = models.buyer_return_model(spark, f"{data_root}/sf0.1").join(labels, "user_id").cache()
    assert scored.filter("user_id % 5 <> 0 or return_probability not between 0 and 1").count() == 0
    assert scored.count() == labels.filter("user_id % 5 = 0").count()
    assert models.roc_auc(scored, "return_probability", "label") >= 0.58


def test_segments_rank_by_spend_and_cover_all_buyers(spark, sf001):
    found = customers.customer_segments(spark, sf001).cache()
    assert found.count() == customers.customer_rfm_values(spark, sf001).count()
    spend = {r.segment: r.m for r in found.groupBy("segment").agg(F.avg("monetary").alias("m")).collect()}
    assert list(sorted(spend, key=spend.get)) == list(customers.SEGMENT_NAMES)


def test_a_second_load_replaces_the_first(spark, sf001, tmp_path):
    first, second = [sorted(map(tuple, warehouse.load_warehouse(spark, sf001, str(tmp_path)).collect())) for _ in range(2)]
    assert first == second
    loaded = warehouse.open_warehouse(spark, str(tmp_path))
    assert {name: loaded.clean(name).count() for name, *_ in first} == {name: rows for name, _, rows, *_ in first}
    assert sales.sales_by_offer(spark, loaded).count() == sales.sales_by_offer(spark, sf001).count()


def test_loaded_rows_are_counted_with_their_orphans(spark, tmp_path):
    at = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    tables = {  # made-up rows, with NULL ids, unknown ids, repeated rows and no products
        "shoppers": [(1, "f", "1990-02-30", at), (2, None, None, at)], "offers": [(1, "50%_off")], "products": [],
        "campaigns": [(1, "spring", "2024-01-01", "")], "calendar_days": [("2024-01-01",), ("20240102",)],
        "order_rows": [(1, 1, None, "2024-01-01", 1, "placed", 1, 1)] * 2 + [(2, 9, 9, "2024-13-01", 1, "placed", 9, None), (3, None, None, None, 1, "placed", None, None)],
        "user_actions": [(1, 9, "click", "2024-01-01 10:00:00", None, None, at), (1, 1, "click", "2024-01-01 10:00:00", None, None, at + dt.timedelta(1)),
                         (2, 1, "click", "today", None, 1, at), (3, None, None, None, 5, 1, at)]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    report = warehouse.load_warehouse(spark, str(tmp_path), f"{tmp_path}/warehouse")
    assert {r.table_name: tuple(r)[1:] for r in report.collect()} == {
        "offers": (1, 1, 0, 0), "campaigns": (1, 1, 1, 0), "calendar_days": (2, 2, 1, 0), "shoppers": (2, 2, 1, 0),
        "products": (0, 0, 0, 0), "order_rows": (4, 4, 1, 1), "user_actions": (4, 3, 1, 2)}
    counts = warehouse._loaded_counts(warehouse.open_warehouse(spark, f"{tmp_path}/warehouse"))
    assert [tuple(counts[name].first()) for name in ("order_rows", "user_actions")] == [(4, 1), (3, 2)]
    plan = counts["order_rows"]._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [order_id") == 1  # one scan of the table gives both counts
