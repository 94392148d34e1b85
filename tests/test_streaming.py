"""Streaming jobs: several micro-batches, a stop and a restart, and the final tables.

The action log and order rows of the smallest sample are split by the test
into four files each (actions in arrival order); the first run sees two of
them, the restart all four.  The final tables must equal the reference
statements over the whole tables, and a run without new files changes
nothing.
"""

import datetime as dt
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoplens.functions.dates import parse_event_time
from shoplens.plans import funnels
from shoplens.sources.schemas import RAW_SCHEMAS
from shoplens.streaming import aggregates, carts, conversions, ingest, reference_sql, stateful
from tests.compare import diff, duckdb_over

PARTS = 4


@pytest.fixture(scope="module")
def sample(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def staged(sample, tmp_path_factory):
    """Part files written by the test from the sample's tables."""
    stage = tmp_path_factory.mktemp("stage")
    actions = pq.read_table(f"{sample}/user_actions.parquet").sort_by("received_at")
    orders = pq.read_table(f"{sample}/order_rows.parquet")
    for name, table in (("user_actions", actions), ("order_rows", orders)):
        n = table.num_rows
        for i in range(PARTS):
            lo, hi = i * n // PARTS, (i + 1) * n // PARTS
            pq.write_table(table.slice(lo, hi - lo), stage / f"{name}_{i}.parquet")
    return stage


def _source(tmp_path, staged, sample, parts):
    src = tmp_path / "source"
    src.mkdir(exist_ok=True)
    for name in ("products", "offers"):
        if not (src / f"{name}.parquet").exists():
            shutil.copy(f"{sample}/{name}.parquet", src / f"{name}.parquet")
    for i in parts:
        for name in ("user_actions", "order_rows"):
            shutil.copy(staged / f"{name}_{i}.parquet", src / f"{name}_{i}.parquet")
    return str(src)


def _run_twice(start, spark, tmp_path, staged, sample):
    target = str(tmp_path / "target")
    src = _source(tmp_path, staged, sample, range(PARTS // 2))
    start(spark, src, target, max_files_per_trigger=1)
    _source(tmp_path, staged, sample, range(PARTS))
    start(spark, src, target, max_files_per_trigger=1)
    return target


def test_ingest_restart_loses_and_duplicates_nothing(spark, tmp_path, staged, sample):
    target = _run_twice(ingest.start_action_ingest, spark, tmp_path, staged, sample)
    table = ingest.ingested_actions(spark, target)
    problems = diff(table, duckdb_over(sample), reference_sql("streaming_action_ingest"))
    assert not problems, "\n".join(problems)
    before = table.count()
    ingest.start_action_ingest(spark, str(tmp_path / "source"), target)
    assert ingest.ingested_actions(spark, target).count() == before
    quarantined = spark.read.parquet(f"{target}/quarantine")
    raw = spark.read.parquet(f"{sample}/user_actions.parquet")
    bad = raw.filter(F.col("action_timestamp").isNotNull() & parse_event_time("action_timestamp").isNull())
    assert quarantined.count() == bad.count()


def test_live_funnel_ends_equal_to_batch_funnel(spark, tmp_path, staged, sample):
    target = _run_twice(stateful.start_funnel, spark, tmp_path, staged, sample)
    assert stateful.published_funnel(spark, target).collect() == funnels.funnel_overall(spark, sample).collect()
    snapshots = spark.read.parquet(f"{target}/published").select("_batch_id").distinct().count()
    assert snapshots >= PARTS  # one published funnel per batch


def test_sessions_after_restart(spark, tmp_path, staged, sample):
    target = _run_twice(stateful.start_sessions, spark, tmp_path, staged, sample)
    sessions = stateful.session_table(spark, target)
    problems = diff(sessions, duckdb_over(sample), reference_sql("streaming_sessions"))
    assert not problems, "\n".join(problems)


def test_late_arrivals_after_restart(spark, tmp_path, staged, sample):
    target = _run_twice(aggregates.start_late_arrivals, spark, tmp_path, staged, sample)
    cols = ["arrival_day", "arrivals", "late_rows", "unparsable_rows", "max_delay_seconds"]
    from shoplens.streaming.common import latest_versions
    got = latest_versions(spark, f"{target}/versions", ["arrival_day"], cols)
    problems = diff(got, duckdb_over(sample), reference_sql("streaming_late_arrivals"))
    assert not problems, "\n".join(problems)


def test_hourly_counts_close_each_hour_once(spark, tmp_path, staged, sample):
    target = _run_twice(aggregates.start_hourly_action_counts, spark, tmp_path, staged, sample)
    closed = aggregates.hourly_table(spark, target)
    before = closed.count()
    aggregates.finish_hourly_action_counts(spark, target)
    written = spark.read.parquet(f"{target}/hourly")
    assert written.count() == written.dropDuplicates(["window_start", "action_type"]).count() > before > 0
    problems = diff(aggregates.hourly_table(spark, target), duckdb_over(sample), reference_sql("streaming_hourly_action_counts"))
    assert not problems, "\n".join(problems)
    assert spark.read.parquet(f"{target}/late_rows").count() > 0


def _actions(spark, folder, name, rows):
    """Made-up actions (id, user, type, time, product, campaign, arrival) as one file of the log."""
    rows = [(i, u, t, at, p, c, dt.datetime.fromisoformat(r).replace(tzinfo=dt.timezone.utc)) for i, u, t, at, p, c, r in rows]
    spark.createDataFrame(rows, RAW_SCHEMAS["user_actions"]).coalesce(1).write.parquet(f"{folder}/user_actions_{name}.parquet")


def test_ingest_writes_a_file_per_day_and_splits_busy_days(spark, tmp_path):
    source, target = str(tmp_path / "source"), str(tmp_path / "target")
    seen = "2024-03-01 00:00:00"
    rows = [(i, i % 7, "click", f"2024-01-0{1 + i % 3} 10:00:00", 1, None, seen) for i in range(300)]
    odd = [(0, 5, "click", "2024-01-01 10:00:00", 1, None, "2024-03-02 00:00:00"),  # delivered again, later
           (300, None, "click", None, None, None, seen), (301, 1, "", "2024-02-30 10:00:00", 1, None, seen)]
    _actions(spark, source, 1, rows + odd)
    ingest.start_action_ingest(spark, source, target)
    files = lambda day: len(list((tmp_path / "target" / "table").glob(f"event_day={day}/*.parquet")))
    assert [files(f"2024-01-0{d}") for d in (1, 2, 3)] == [1, 1, 1] and files("__HIVE_DEFAULT_PARTITION__") == 1
    got = {r.action_id: r for r in ingest.ingested_actions(spark, target).collect()}
    assert ingest.ingested_actions(spark, target).count() == len(got) == 302
    assert got[0].user_id == 0 and got[300].event_day is None and got[301].event_day is None
    assert [r.action_id for r in spark.read.parquet(f"{target}/quarantine").collect()] == [301]
    # A live batch: thousands of actions, all of one day.
    _actions(spark, source, 2, [(i, i % 7, "click", "2024-02-01 10:00:00", 1, None, seen) for i in range(1000, 9000)])
    sizes = [f"spark.sql.adaptive.{key}" for key in ("advisoryPartitionSizeInBytes", "coalescePartitions.minPartitionSize")]
    before = {key: spark.conf.get(key) for key in sizes}
    try:
        for key in sizes:
            spark.conf.set(key, "16k")
        ingest.start_action_ingest(spark, source, target)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert files("2024-02-01") > 1 and ingest.ingested_actions(spark, target).count() == 8302


def test_an_action_dated_ahead_closes_no_hour(spark, tmp_path):
    source, target = str(tmp_path / "source"), str(tmp_path / "target")
    _actions(spark, source, 1, [(1, 1, "click", "2024-01-01 10:10:00", 1, None, "2024-01-01 10:11:00"),
                                (2, 1, "click", "2024-01-09 10:10:00", 1, None, "2024-01-01 10:12:00")])
    aggregates.start_hourly_action_counts(spark, source, target)
    _actions(spark, source, 2, [(3, 2, "click", "2024-01-01 10:20:00", 1, None, "2024-01-01 11:59:00")])
    aggregates.start_hourly_action_counts(spark, source, target)
    aggregates.finish_hourly_action_counts(spark, target)
    rows = aggregates.hourly_table(spark, target).orderBy("window_start").collect()
    assert [(r.actions, r.users) for r in rows] == [(2, 2), (1, 1)]


def test_a_late_order_withdraws_a_reminder(spark, tmp_path):
    source, target = str(tmp_path / "source"), str(tmp_path / "target")
    _actions(spark, source, 1, [(1, 1, "add_to_cart", "2024-01-01 10:00:00", 7, None, "2024-01-01 10:00:01"),
                                (2, 1, "add_to_cart", "2024-01-01 12:00:00", 7, None, "2024-01-01 12:00:01"),
                                (3, 2, "add_to_cart", "2024-01-01 12:00:00", 7, None, "2024-01-01 12:00:01")])
    carts.start_cart_reminders(spark, source, target)
    assert carts.reminder_table(spark, target).count() == 0  # a day hasn't passed yet
    _actions(spark, source, 2, [(4, 9, "search", "2024-01-02 15:00:00", None, None, "2024-01-02 15:00:00")])
    carts.start_cart_reminders(spark, source, target)
    assert {(r.user_id, r.opened_at.hour) for r in carts.reminder_table(spark, target).collect()} == {(1, 10), (2, 12)}
    # The order of user 1 arrives two days late and closes the first row only: the second one opens a cart of its own.
    _actions(spark, source, 3, [(5, 1, "order", "2024-01-01 11:00:00", 7, None, "2024-01-03 11:00:00")])
    carts.start_cart_reminders(spark, source, target)
    assert {(r.user_id, r.opened_at.hour) for r in carts.reminder_table(spark, target).collect()} == {(1, 12), (2, 12)}
    notices = spark.read.parquet(f"{target}/notices").filter("user_id = 1").orderBy("_batch_id", "opened_at").collect()
    assert [(r.opened_at.hour, r.withdrawn) for r in notices] == [(10, False), (10, True), (12, False)]


LIVE = [(carts.start_cart_reminders, carts.reminder_table, "live_cart_reminders"),
        (conversions.start_campaign_conversions, conversions.conversion_table, "live_campaign_conversions")]


@pytest.mark.parametrize("start,table,name", LIVE)
def test_live_tables_over_repeated_and_conflicting_deliveries(spark, odd_dir, tmp_path, start, table, name):
    start(spark, odd_dir, str(tmp_path / "target"))
    problems = diff(table(spark, str(tmp_path / "target")), duckdb_over(odd_dir), reference_sql(name))
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("start,table,name", [
    *LIVE,
    (stateful.start_sessions, stateful.session_table, "streaming_sessions"),
    (aggregates.start_campaign_visit_counts, aggregates.campaign_visit_table, "streaming_campaign_visit_counts"),
])
def test_a_folder_in_any_arrival_order_gives_the_same_table(spark, tmp_path, staged, sample, start, table, name):
    # The latest arrivals are read first, from the files of one folder.
    source = tmp_path / "source"
    folder = source / "user_actions.parquet"
    folder.mkdir(parents=True)
    target = str(tmp_path / "target")
    for parts in ((3, 1), (0, 2)):
        for i in parts:
            shutil.copy(staged / f"user_actions_{i}.parquet", folder / f"part-{i}.parquet")
        start(spark, str(source), target, max_files_per_trigger=1)
    problems = diff(table(spark, target), duckdb_over(sample), reference_sql(name))
    assert not problems, "\n".join(problems)
