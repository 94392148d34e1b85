"""Time between ordered funnel steps, checked against a plain-Python rebuild from the raw log."""

import datetime as dt
import math
import re

import pyarrow.parquet as pq
import pytest

from shoplens.plans import funnels

STEPS = ["website_visit", "click", "add_to_cart", "order"]
LABELS = ["website_visit", "click", "order_cart", "order_placed"]
STRICT_TIME = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?")


def _parse(text):
    if text is None or not STRICT_TIME.fullmatch(text):
        return None
    try:
        return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None


def _brute_force_gaps(rows):
    """Per step index 1..3, the list of in-order gaps in microseconds."""
    by_user = {}
    for user, typ, text in rows:
        ts = _parse(text)
        if user is None or ts is None or typ not in STEPS:
            continue
        by_user.setdefault(user, {}).setdefault(typ, []).append(ts)
    gaps = {i: [] for i in range(1, len(STEPS))}
    for times in by_user.values():
        prev = min(times.get(STEPS[0], []), default=None)
        for i in range(1, len(STEPS)):
            if prev is None:
                break
            later = [t for t in times.get(STEPS[i], []) if t >= prev]
            if not later:
                break
            cur = min(later)
            gaps[i].append((cur - prev) // dt.timedelta(microseconds=1))
            prev = cur
    return gaps


def _check(result, gaps, accuracy):
    got = {r.step_number: r for r in result.collect()}
    expected_steps = {i + 1 for i, g in gaps.items() if g}
    assert set(got) == expected_steps
    for i, values in gaps.items():
        if not values:
            continue
        r = got[i + 1]
        assert r.action_type == LABELS[i]
        assert r.users == len(values)
        vs = sorted(values)
        n = len(vs)
        slack = max(1, math.ceil(n / accuracy))
        for q, seconds in ((0.5, r.median_seconds), (0.9, r.p90_seconds)):
            micros = round(seconds * 1_000_000)
            positions = [k + 1 for k, v in enumerate(vs) if v == micros]
            target = max(1, math.ceil(q * n))
            assert positions and min(abs(p - target) for p in positions) <= slack, (i, q, seconds)


def _raw_rows(folder):
    table = pq.read_table(f"{folder}/user_actions.parquet",
                          columns=["user_id", "action_type", "action_timestamp"])
    return list(zip(*[table.column(c).to_pylist() for c in ("user_id", "action_type", "action_timestamp")]))


def test_durations_match_brute_force_at_sf001(spark, sf001):
    _check(funnels.funnel_step_durations(spark, sf001), _brute_force_gaps(_raw_rows(sf001)),
           funnels.DURATION_ACCURACY)


def test_durations_match_brute_force_on_odd_tables(spark, odd_dir):
    _check(funnels.funnel_step_durations(spark, odd_dir), _brute_force_gaps(_raw_rows(odd_dir)),
           funnels.DURATION_ACCURACY)


@pytest.fixture
def small_log(spark, tmp_path):
    # Made-up visits for the test: equal times, out-of-order rows, a skipped
    # step, a NULL user, bad time text and fractional seconds.
    rows = [
        (1, "website_visit", "2024-01-01 10:00:00"), (1, "click", "2024-01-01 10:00:30"),
        (1, "add_to_cart", "2024-01-01 10:05:00"), (1, "order", "2024-01-01 11:05:00"),
        (2, "click", "2024-01-01 09:00:00"), (2, "website_visit", "2024-01-01 09:30:00"),
        (2, "click", "2024-01-01 09:30:00"), (2, "add_to_cart", "2024-01-01 09:29:00"),
        (3, "website_visit", "2024-01-02 08:00:00.250000"), (3, "click", "2024-01-02 08:00:01.5"),
        (3, "order", "2024-01-02 09:00:00"),
        (None, "website_visit", "2024-01-03 00:00:00"), (None, "click", "2024-01-03 00:01:00"),
        (4, "website_visit", "2024-02-30 10:00:00"), (4, "click", "2024-01-04 10:00:00"),
        (5, "website_visit", "2024-01-05 10:00:00"), (5, "Click", "2024-01-05 10:01:00"),
        (5, "click", "2024-01-05 10:10:00"), (5, "click", "2024-01-05 10:02:00"),
    ]
    folder = tmp_path / "shop"
    schema = "user_id bigint, action_type string, action_timestamp string, product_id bigint, campaign_id bigint"
    frame = spark.createDataFrame([(u, a, ts, None, None) for u, a, ts in rows], schema)
    frame.coalesce(1).write.parquet(str(folder / "user_actions.parquet"))
    return str(folder), rows


def test_durations_on_a_small_made_up_log(spark, small_log):
    folder, rows = small_log
    result = funnels.funnel_step_durations(spark, folder)
    got = {r.step_number: r for r in result.collect()}
    # Users 1, 2, 3 and 5 click in order: 30 s, 0 s, 1.25 s and 120 s.
    assert got[2].users == 4
    assert got[2].median_seconds == 1.25
    assert got[2].p90_seconds == 120.0
    # Only user 1 carts after clicking; user 2's cart precedes the visit.
    assert got[3].users == 1 and got[3].median_seconds == 270.0
    assert got[4].users == 1 and got[4].p90_seconds == 3600.0
    _check(result, _brute_force_gaps(rows), funnels.DURATION_ACCURACY)
