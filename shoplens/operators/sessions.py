"""Browsing sessions: runs of a user's activity without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SESSION_GAP_SECONDS = 30 * 60


def number_sessions(slots: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """``slots`` with the column _session, which counts each user's sessions.

    ``slots`` has a row per user and time slot (user_id, slot, first_at,
    last_at).  Slots are no longer than the gap, so two actions in one slot share
    a session and only the time between slots can end it.  The window sees one
    row per slot, however many actions a user has in it.
    """
    by_user = Window.partitionBy("user_id").orderBy("slot")
    pause = F.unix_micros("first_at") - F.unix_micros(F.lag("last_at").over(by_user))
    starts = F.when(pause <= gap_seconds * 1_000_000, 0).otherwise(1)
    return slots.withColumn("_starts", starts).withColumn("_session", F.sum("_starts").over(by_user)).drop("_starts")
