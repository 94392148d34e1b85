"""Hand-worked answers on small tables made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.functions.dates import parse_day, parse_event_time
from shoplens.operators.rates import value_rates
from shoplens.operators.retention import active_months, monthly_retention
from shoplens.plans import attribution, forecast, models, recommend, report
from shoplens.sources.schemas import RAW_SCHEMAS
from shoplens.sources.tables import ShopTables


def test_nothing_may_follow_a_day_or_time(spark):
    row = spark.createDataFrame([("2024-03-05\n", "2024-03-05 10:00:00\n", "2024-03-05")], "a string, b string, c string") \
        .select(parse_day("a"), parse_event_time("b"), parse_day("c")).first()
    assert tuple(row) == (None, None, dt.date(2024, 3, 5))


@pytest.mark.parametrize("match,january", [("month_number", ("2024-01", 2, 1, 50.0)), ("calendar", ("2024-01", 2, 0, 0.0))])
def test_months_with_unknown_buyers_only_are_listed(spark, match, january):
    d = dt.date
    rows = spark.createDataFrame([(1, d(2024, 1, 5)), (1, d(2023, 2, 5)), (2, d(2024, 1, 9)), (None, d(2024, 1, 9)),
                                  (None, d(2024, 5, 1))], "user_id long, day date")
    found = [tuple(r) for r in monthly_retention(active_months(rows), match).orderBy("month_name").collect()]
    assert found == [("2023-02", 1, 0, 0.0), january, ("2024-05", 0, 0, None)]


def test_rates_count_listed_values_exactly(spark):
    rows = spark.createDataFrame([("a", "x"), ("a", "x"), ("a", "X"), ("b", None)], "g string, v string")
    found = {(r.g, r.value): (r.value_rows, r.percentage) for r in value_rates(rows, "v", ["x", "y"], ["g"]).collect()}
    assert found == {("a", "x"): (2, 66.67), ("a", "y"): (0, 0.0), ("b", "x"): (0, 0.0), ("b", "y"): (0, 0.0)}


def test_each_group_of_buyers_gets_its_own_products(spark):
    rows = [(u, p, 1.0) for u in range(20) for p in range(6) if (u + p) % 6] \
        + [(u, p, 1.0) for u in range(100, 120) for p in range(50, 56) if (u + p) % 6]
    found = recommend.recommend(spark.createDataFrame(rows, "user_id long, product_id long, strength double"), k=5).collect()
    assert {r.user_id for r in found} == {u for u, _, _ in rows}
    assert all((r.user_id < 100) == (r.product_id < 50) for r in found)
    assert max(r["rank"] for r in found) == 5


def test_the_last_of_many_touches_gets_the_order(spark):
    start = dt.datetime(2024, 1, 1, 12)
    touches = [(1, k, "website_visit", 7 if k < 150 else 8, start + dt.timedelta(seconds=20 * k)) for k in range(200)]
    rows = touches + [(1, 900, "order", None, start + dt.timedelta(seconds=20 * 99)), (1, 901, "order", None, start + dt.timedelta(hours=9))]
    actions = spark.createDataFrame(rows, "user_id long, action_id long, action_type string, campaign_id long, action_timestamp timestamp")
    found = attribution.journeys(actions).filter("not is_order").groupBy("journey").agg(F.count("*"), F.max("campaign_id"))
    assert {tuple(r) for r in found.collect()} == {(0, 100, 7), (1, 100, 8)}


def test_products_without_a_category_get_a_forecast(spark, tmp_path):
    tables = {"offers": [(1, "Free_shipping")], "products": [(1, "a", None, 10), (2, "b", "Books", 10)],
              "calendar_days": [(f"2024-{m:02}-01",) for m in range(1, 13)],
              "order_rows": [(m, 1, p, f"2024-{m:02}-01", 2, "placed", 1, None) for m in range(1, 13) for p in (1, 2)]}
    for name, rows in tables.items():
        schema = RAW_SCHEMAS[name]
        df = spark.createDataFrame([tuple(str(v) if v is not None else None for v in r) for r in rows],
                                   ", ".join(f"`{f.name}` string" for f in schema.fields))
        df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.parquet(f"{tmp_path}/{name}.parquet")
    found = {(r.category, r.month): r.forecast_sales for r in forecast.monthly_sales_forecast(spark, str(tmp_path)).collect()}
    assert found == {(c, f"2025-{m:02}"): 20.0 for c in (None, "Books") for m in (1, 2, 3)}


def test_the_report_writes_every_analysis(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001"
    written = {r.analysis: r for r in report.write_full_report(spark, source, str(tmp_path / "out")).collect()}
    assert set(written) == set(report.ANALYSES)
    for name in ("funnel_by_visit_month", "sales_by_gender", "cancellation_rate_by_offer"):
        assert written[name].rows == report.ANALYSES[name](spark, ShopTables(spark, source)).count() > 0


def test_recommendations_do_not_depend_on_the_portions_that_shoppers_are_scored_in(spark, monkeypatch):
    rows = [(user, product, 1.0 + (user * product) % 5) for user in range(40) for product in range(12) if (user + product) % 3]
    strengths = spark.createDataFrame(rows, "user_id long, product_id long, strength double")
    whole = sorted(recommend.recommend(strengths, k=4).collect())
    monkeypatch.setattr(recommend, "PORTION_ROWS", 100)
    portioned = recommend.recommend(strengths, k=4)
    assert len(whole) == 160 and sorted(portioned.collect()) == whole
    # Nothing is left to shuffle once all portions are stored.
    assert "Exchange" not in portioned._jdf.queryExecution().executedPlan().toString()


def test_distinct_values_of_users_are_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(models, "TASK_ROWS", 100)
    rows = spark.range(1000).selectExpr("id % 50 as user_id", "if(id % 3 = 0, null, id % 7) as value")
    want = {r.user_id: r.n for r in rows.groupBy("user_id").agg(F.count_distinct("value").alias("n")).collect()}
    found = models.by_user(rows, new=F.col("value")).groupBy("user_id").agg(F.sum("new").alias("n"))
    assert {r.user_id: r.n for r in found.collect()} == want
    assert found.rdd.getNumPartitions() == 11
