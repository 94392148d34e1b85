"""Conversion funnels.

A funnel is an ordered list of action types.  A user (or any key) reaches
step k when it has rows of each of the first k types; with ``ordered`` funnels
the rows must also be in time order.  The log is read once: one aggregation
per key turns the rows into a boolean per step, and one more counts the keys
reaching each step per segment.  Both aggregations combine map-side, so hot
users or segments never gather in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.numbers import percent

# The four shopping steps as (action_type in the log, label in results).
SHOPPING_STEPS = (
    ("website_visit", "website_visit"),
    ("click", "click"),
    ("add_to_cart", "order_cart"),
    ("order", "order_placed"),
)


def step_flag_name(i: int) -> str:
    return f"_step{i + 1}"


def reached_name(i: int) -> str:
    return f"_reached{i + 1}"


def step_flags(actions: DataFrame, step_types: Sequence[str], keys: Sequence[str] = ("user_id",),
               type_col: str = "action_type", extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """One row per key with ``_step{k}`` true when the key has a row of step k's type."""
    t = F.col(type_col)
    return (actions.filter(t.isin(list(step_types)))
            .groupBy(*keys)
            .agg(*[F.bool_or(t == F.lit(s)).alias(step_flag_name(i)) for i, s in enumerate(step_types)],
                 *extra_aggs))


def cumulative_reach(n_steps: int, first: Column | None = None, later_guard: Column | None = None
                     ) -> dict[str, Column]:
    """``_reached{k}`` = step flags 1..k all true.

    ``first`` replaces the step-1 condition (for segments defined by a visit);
    ``later_guard`` is ANDed into steps 2 and on (for example a non-NULL user).
    """
    out: dict[str, Column] = {}
    prev = F.coalesce(first if first is not None else F.col(step_flag_name(0)), F.lit(False))
    out[reached_name(0)] = prev
    for i in range(1, n_steps):
        cond = F.coalesce(F.col(step_flag_name(i)), F.lit(False))
        if later_guard is not None:
            cond = cond & later_guard
        prev = prev & cond
        out[reached_name(i)] = prev
    return out


def funnel_table(reach: DataFrame, labels: Sequence[str], segments: Sequence[str] = (),
                 keep_empty_steps: bool = False, with_step_number: bool = False,
                 drop_empty_segments: bool = False) -> DataFrame:
    """Count keys reaching each step per segment and stack the steps into rows.

    ``reach`` holds the segment columns and ``_reached{k}`` booleans.  Output:
    segments, [step_number], action_type, users, prev_step_users,
    drop_percentage.  Steps nobody reached are dropped unless
    ``keep_empty_steps``; ``drop_empty_segments`` removes segments with
    nobody at step 1.
    """
    n = len(labels)
    counts = reach.groupBy(*segments).agg(
        *[F.count_if(F.col(reached_name(i))).alias(f"_users{i + 1}") for i in range(n)])
    if drop_empty_segments:
        counts = counts.filter(F.col("_users1") > 0)
    steps = F.array(*[
        F.struct(
            F.lit(i + 1).alias("step_number"),
            F.lit(labels[i]).alias("action_type"),
            F.col(f"_users{i + 1}").alias("users"),
            (F.col(f"_users{i}") if i else F.lit(None).cast("bigint")).alias("prev_step_users"),
        ) for i in range(n)])
    rows = counts.select(*segments, F.inline(steps))
    if not keep_empty_steps:
        rows = rows.filter(F.col("users") > 0)
    drop = percent(F.col("prev_step_users") - F.col("users"), F.col("prev_step_users")).cast("double")
    cols = [*segments, *(["step_number"] if with_step_number else []),
            "action_type", "users", "prev_step_users", drop.alias("drop_percentage")]
    return rows.select(*cols)


def ordered_step_times(timed: DataFrame, step_types: Sequence[str], key: str = "user_id",
                       type_col: str = "action_type", time_col: str = "ts") -> DataFrame:
    """Per key, the earliest time each step can be reached in order.

    Step 1 is the key's earliest row of the first type; step k is its
    earliest row of type k at or after step k-1's time (equal times allowed).
    Taking the earliest time at every step is optimal, so a key reaches
    step k exactly when ``_t{k}`` is not NULL.  Each step is one equi-join on
    the key plus a time filter and a min aggregation, so no key's rows are
    ever gathered into one list.
    """
    typed = timed.select(key, type_col, time_col)
    first = (typed.filter(F.col(type_col) == F.lit(step_types[0]))
             .groupBy(key).agg(F.min(time_col).alias("_t1")))
    result = first
    prev = first
    for i, s in enumerate(step_types[1:], start=2):
        rows = typed.filter(F.col(type_col) == F.lit(s)).select(key, F.col(time_col).alias("_t"))
        nxt = (prev.join(rows, key)
               .filter(F.col("_t") >= F.col(f"_t{i - 1}"))
               .groupBy(key).agg(F.min("_t").alias(f"_t{i}")))
        result = result.join(nxt, key, "left")
        prev = nxt
    return result
