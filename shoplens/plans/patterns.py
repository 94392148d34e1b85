"""What happens or sells together: common action sequences of sessions, and sets of products ordered together."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import parse_event_time
from shoplens.operators.sessions import SESSION_GAP_SECONDS
from shoplens.plans.quality import first_deliveries
from shoplens.session import stored
from shoplens.sources.tables import read_raw

ANY_LENGTH = (1 << 31) - 1


def session_sequences(actions: DataFrame) -> DataFrame:
    """(user_id, session, steps): the action types of each browsing session in time order, equal times by action id.

    ``actions`` has user_id, action_id, action_type and ts, once per action and without NULLs.
    """
    by_user = Window.partitionBy("user_id").orderBy("ts", "action_id")
    pause = F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(by_user))
    starts = F.when(pause <= SESSION_GAP_SECONDS * 1_000_000, 0).otherwise(1)
    numbered = actions.withColumn("starts", starts).withColumn("session", F.sum("starts").over(by_user))
    steps = F.array_sort(F.collect_list(F.struct("ts", "action_id", "action_type")))
    return numbered.groupBy("user_id", "session").agg(steps.getField("action_type").alias("steps"))


def frequent_sequences(sessions: DataFrame, percent: int = 1) -> DataFrame:
    """(sequence, steps, sessions): the sequences that at least ``percent`` % of all ``sessions`` (steps) contain.

    Other steps may lie between those of a sequence, and there is no bound on its
    length.  PrefixSpan grows sequences step by step over what remains of the
    sessions that contain them.
    """
    sessions = stored(sessions.select(F.transform("steps", lambda s: F.array(s)).alias("sequence")), "session-sequences")
    total = sessions.count()
    least = max(1, -(-total * percent // 100))
    # Half a session less than ``least``, so that no rounding of the share can move the bound.
    miner = PrefixSpan(minSupport=(least - 0.5) / max(total, 1), maxPatternLength=ANY_LENGTH)
    steps = F.flatten("sequence")
    return miner.findFrequentSequentialPatterns(sessions).select(
        F.array_join(steps, " > ").alias("sequence"), F.size(steps).alias("steps"), F.col("freq").alias("sessions"))


def common_action_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action sequences that at least 1 % of browsing sessions have in common."""
    first = first_deliveries(read_raw(spark, data_dir, "user_actions"))
    actions = first.select("user_id", "action_id", "action_type", parse_event_time("action_timestamp").alias("ts")) \
        .filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    return frequent_sequences(session_sequences(actions))


def frequent_sets(baskets: DataFrame, smallest: int = 3, least: int = 5) -> DataFrame:
    """(items, orders): the sets of ``smallest`` or more items that ``least`` or more of ``baskets`` (items) contain.

    Sets grow by one item at a time.  Two frequent sets of a basket that overlap
    in all but one item each make a candidate for the next size, so only sets with
    frequent parts are ever counted.  Every step is a join or a count, which spills
    to disk, and no task holds more than its share.
    """
    rows = stored(baskets.filter(F.size("items") >= smallest).withColumn("basket", F.monotonically_increasing_id())
                  .select("basket", F.explode("items").alias("item")), "basket-items")
    counts = stored(rows.groupBy("item").agg(F.count(F.lit(1)).alias("orders")).filter(F.col("orders") >= least), "frequent-items")
    # The most frequent item comes first everywhere: it then never is what two sets have in common.
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("orders")).alias("less"), "item")))
    ordered = rows.join(counts, "item").groupBy("basket").agg(ranked.getField("item").alias("items")).filter(F.size("items") >= smallest)
    held = (stored(ordered, "baskets").select("basket", "items", F.posexplode("items").alias("place", "item"))
            .select("basket", "item", F.explode(F.expr("slice(items, place + 2, size(items))")).alias("later"))
            .select("basket", F.array("item", "later").alias("items")))
    found, size = counts.select(F.array("item").alias("items"), "orders"), 2
    while True:
        counts = stored(held.groupBy("items").agg(F.count(F.lit(1)).alias("orders")).filter(F.col("orders") >= least), "frequent-sets")
        if counts.isEmpty():
            break
        found = found.unionByName(counts)
        frequent = stored(held.join(counts, "items", "left_semi"), "basket-sets")
        longer = frequent.select("basket", F.slice("items", 1, size - 1).alias("shared"), F.slice("items", size, 1).alias("last"))
        held = (frequent.select("basket", F.slice("items", 2, size - 1).alias("shared"), "items").join(longer, ["basket", "shared"])
                .select("basket", F.concat("items", "last").alias("items")))
        size += 1
    return found.filter(F.size("items") >= smallest).select(F.sort_array("items").alias("items"), "orders")


def product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of three or more products that at least five orders contain, as candidates for bundles."""
    rows = read_raw(spark, data_dir, "order_rows").filter(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
    baskets = rows.groupBy("order_id").agg(F.collect_set("product_id").alias("items"))
    return frequent_sets(baskets).select(F.array_join(F.col("items").cast("array<string>"), ",").alias("product_ids"),
                                         F.size("items").alias("set_size"), "orders")
