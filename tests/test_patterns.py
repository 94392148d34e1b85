"""Frequent sequences and sets against plain enumeration, on small sessions and baskets made up for the test."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

from shoplens.plans import activity, patterns
from shoplens.plans.quality import first_deliveries
from shoplens.sources.schemas import RAW_SCHEMAS


def test_sequences_equal_enumeration(spark):
    rnd = random.Random(1)
    sessions = [rnd.choices(["visit", "click", "cart", "order"], weights=[4, 4, 2, 1], k=rnd.randrange(1, 8)) for _ in range(120)]
    found = Counter()
    for s in sessions:
        found.update({tuple(s[i] for i in places) for n in range(1, len(s) + 1) for places in combinations(range(len(s)), n)})
    want = {(" > ".join(seq), len(seq), n) for seq, n in found.items() if 100 * n >= 10 * len(sessions)}
    got = patterns.frequent_sequences(spark.createDataFrame([(s,) for s in sessions], "steps array<string>"), percent=10)
    assert {tuple(r) for r in got.collect()} == want
    assert max(steps for _, steps, _ in want) > 3


def test_sets_equal_enumeration(spark):
    rnd = random.Random(2)
    baskets = [sorted(rnd.sample(range(1, 12), rnd.randrange(1, 7))) for _ in range(150)]
    found = Counter(items for b in baskets for n in range(3, len(b) + 1) for items in combinations(b, n))
    got = patterns.frequent_sets(spark.createDataFrame([(b,) for b in baskets], "items array<long>"))
    assert {(tuple(r["items"]), r.orders) for r in got.collect()} == {(s, n) for s, n in found.items() if n >= 5}


def test_sets_come_from_joins_and_counts_that_can_spill(spark):
    baskets = [(list(range(first, first + 8)),) for first in (1, 1, 1, 1, 1, 4)]
    found = patterns.frequent_sets(spark.createDataFrame(baskets, "items array<long>"))
    assert found.count() == sum(len(list(combinations(range(8), n))) for n in range(3, 9)) and found.filter("orders = 6").count() == 10 + 5 + 1
    # Trees or lists that a task builds in memory would show up as rows made outside of the plan.
    assert "ExistingRDD" not in found._jdf.queryExecution().toString()


def test_no_baskets_or_sessions(spark):
    assert patterns.frequent_sets(spark.createDataFrame([], "items array<long>")).count() == 0
    assert patterns.frequent_sequences(spark.createDataFrame([], "steps array<string>")).count() == 0


def test_shop_results_keep_their_laws(spark, sf001):
    sets = {tuple(r.product_ids.split(",")): r.orders for r in patterns.product_sets(spark, sf001).collect()}
    assert all(n >= 5 and list(map(int, s)) == sorted(map(int, s)) for s, n in sets.items())
    sequences = {tuple(r.sequence.split(" > ")): r.sessions for r in patterns.common_action_sequences(spark, sf001).collect()}
    assert ("website_visit",) in sequences
    for s, n in sequences.items():
        assert all(sequences[s[:i] + s[i + 1:]] >= n for i in range(len(s)) if len(s) > 1)


def test_browsing_paths_of_odd_actions(spark, tmp_path):
    at = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = [  # made-up actions: user, type, time
        (1, "click", "10:29:50"), (1, "click", "10:30:10"), (1, "order", "11:00:10"), (1, "click", "11:30:11"),
        (2, None, "10:00:05"), (2, "click", "10:00:10"), (2, "order", "10:00:20"),  # without a type, in one minute
        (3, None, "10:00:05"), (3, "click", "10:01:10"), (3, "order", "10:02:20"),  # and in three
        (None, "click", "10:00:00"), (4, "click", "25:00:00"), (4, "click", None), (5, "search", "10:00:00")]
    log = [(i, user, kind, time and f"2024-02-01 {time}", 7, None, at) for i, (user, kind, time) in enumerate(rows)]
    last = len(log) - 1
    log += [log[0], (1, 1, "search", "2024-02-01 10:30:10", 7, None, at + dt.timedelta(hours=1)),  # delivered again
            (last, 5, "click", "2024-02-01 10:00:00", 9, None, at)]  # arrived at the same time
    spark.createDataFrame(log, RAW_SCHEMAS["user_actions"]).write.parquet(f"{tmp_path}/user_actions.parquet")
    got = {r.path: (r.sessions, r.users, r.session_share) for r in activity.browsing_paths(spark, str(tmp_path)).collect()}
    assert got == {"click > order": (1, 1, 20.0), "click": (2, 2, 40.0), "": (1, 1, 20.0), "order": (1, 1, 20.0)}


def test_first_deliveries_carry_only_the_columns_given(spark):
    log = spark.createDataFrame([(1, "b", 2), (1, "a", 1), (1, "c", 1)], "action_id long, action_type string, received_at long")
    assert [tuple(r) for r in first_deliveries(log).collect()] == [(1, "a", 1)]
