"""Error margins, shared groups and levels of a series against plain computations on data made up for the test."""

import datetime as dt
from itertools import combinations

import numpy as np

from shoplens.operators.levels import level_starts
from shoplens.plans.customers import shared_members
from shoplens.plans.levels import sales_levels, sales_levels_by_category
from shoplens.plans.margins import ratio_margins


def _cheapest_cuts(values, shortest):
    """The best cuts by trying all of them."""
    n = len(values)
    price = 2 * np.square(np.diff(values)).sum() / (2 * (n - 1)) * np.log(n)
    found = []
    for k in range(n // shortest):
        for cuts in combinations(range(1, n), k):
            bounds = [0, *cuts, n]
            if all(b - a >= shortest for a, b in zip(bounds, bounds[1:])):
                deviation = sum(np.square(values[a:b] - values[a:b].mean()).sum() for a, b in zip(bounds, bounds[1:]))
                found.append((round(deviation + k * price, 7), k, cuts))
    return [0, *min(found)[2]]


def test_levels_equal_trying_all_cuts():
    rnd = np.random.default_rng(1)
    cut = 0
    for _ in range(150):
        n = rnd.integers(4, 13)
        values = np.round(np.repeat(rnd.integers(0, 9, 4), 3)[:n] * 3.0 + rnd.integers(0, 3, n))
        assert level_starts(values, shortest=2) == _cheapest_cuts(values, 2)
        cut += len(level_starts(values, shortest=2)) > 1
    assert cut > 20


def test_planted_breaks_are_found_and_flat_series_stay_whole():
    rnd = np.random.default_rng(2)
    noise = rnd.normal(0, 10, 1000)
    assert level_starts(1000 + noise) == [0]
    assert level_starts(np.full(400, 0.1)) == [0]
    starts = level_starts(1000 + noise + 60 * (np.arange(1000) >= 300) - 90 * (np.arange(1000) >= 720))
    assert len(starts) == 3 and abs(starts[1] - 300) <= 2 and abs(starts[2] - 720) <= 2
    assert level_starts(np.array([1.0])) == [0]


def test_levels_span_the_days_with_any_sales(spark):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    days = spark.createDataFrame([(day(n),) for n in range(100)], "date date")
    rows = [("a", day(n), 5.0 + n % 2) for n in range(10, 50)] + [(None, day(n), 7.0) for n in range(20, 90)] + [("b", day(15), None), ("b", day(200), 1.0)]
    got = sales_levels(spark.createDataFrame(rows, "category string, date date, sales double"), days).collect()
    assert [(r.level_start, r.level_end, r.mean_daily_sales) for r in got if r.category == "b"] == [(day(10), day(89), 0.0)]
    assert [(r.level_start, r.level_end) for r in sorted(got, key=lambda r: r.level_start) if r.category == "a"] == [(day(10), day(49)), (day(50), day(89))]
    assert max(r.level_end for r in got if r.category is None) == day(89)
    assert sales_levels(spark.createDataFrame([], "category string, date date, sales double"), days).count() == 0


def test_levels_of_the_shop_cover_the_span_without_gaps(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        levels = {}
        for r in sales_levels_by_category(spark, folder).collect():
            levels.setdefault(r.category, []).append((r.level_start, r.level_end))
        assert len({(min(found)[0], max(found)[1]) for found in levels.values()}) == 1
        for found in levels.values():
            found.sort()
            assert all(b[0] == a[1] + dt.timedelta(days=1) for a, b in zip(found, found[1:]))


def test_margins_cover_the_true_rate(spark):
    """Of 300 samples of 500 users each, about 95 % have the true rate within their margins."""
    rnd = np.random.default_rng(3)
    samples, users, rate = 300, 500, 0.3
    whole = rnd.lognormal(3, 0.7, (users, samples))
    part = whole * rnd.beta(0.6, 1.4, (users, samples))
    names = [f"{kind}{i}" for i in range(samples) for kind in "xy"]
    table = spark.createDataFrame(np.stack([whole, part], axis=2).reshape(users, -1).tolist(), names)
    got = ratio_margins(table, {str(i): (f"y{i}", f"x{i}") for i in range(samples)}).collect()
    assert 0.9 <= np.mean([r.lower <= rate <= r.upper for r in got]) <= 0.99


def test_rates_without_a_whole_have_no_margins(spark):
    rows = ratio_margins(spark.createDataFrame([(0, 0)], "y int, x int"), {"r": ("y", "x")}).collect()
    assert [tuple(r) for r in rows] == [("r", None, None, None)]


def test_large_groups_are_shared_within_the_stated_error(spark):
    members = spark.range(90_000).selectExpr("id", "explode(array(if(id < 60000, 'a', null), if(id >= 30000, 'b', null), if(id < 10, 'c', null))) as name") \
        .filter("name is not null").selectExpr("'letter' as kind", "name", "id")
    got = {(r.first_group, r.second_group): r.shared for r in shared_members(members, "id").collect()}
    assert set(got) == {("a", "b"), ("a", "c"), ("b", "c")}
    assert abs(got["a", "b"] - 30_000) <= 0.05 * 90_000 and abs(got["a", "c"] - 10) <= 0.05 * 60_000 and got["b", "c"] == 0
