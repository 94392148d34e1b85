"""Days between a user's consecutive rows.

Rows are first counted per (user, day).  The window that finds the previous
day then runs over at most one row per day of the time span for each user,
so a user with a huge share of all rows still has a short window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Most rows one task expands from a single (user, day) count.
ROWS_PER_PIECE = 1_000_000


def daily_counts_with_previous_day(rows: DataFrame, user: str = "user_id", day: str = "day") -> DataFrame:
    """One row per (user, day): ``n`` rows that day and ``prev_day``, the user's previous day."""
    daily = rows.groupBy(user, day).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(user).orderBy(day)
    return daily.withColumn("prev_day", F.lag(day).over(w))


def row_gaps(rows: DataFrame, user: str = "user_id", day: str = "day",
             piece_rows: int = ROWS_PER_PIECE) -> DataFrame:
    """One output row per input row: user, day, prev_day and gap_days.

    Rows sorted by day; the first row of a day follows the user's previous
    day, further rows on the same day follow that same day with gap 0.

    Each (user, day) count is cut into pieces of at most ``piece_rows`` rows
    (one piece for all but huge days) and the pieces are spread over the
    shuffle partitions before they expand back into rows, so a day holding a
    large share of all rows is written by many tasks.  The spread shuffles
    the small per-day table only, never the expanded rows.
    """
    d = daily_counts_with_previous_day(rows, user, day)
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    last_piece = F.floor((F.col("n") - 1) / F.lit(piece_rows)).cast("long")
    pieces = (d.select(user, day, "prev_day", "n",
                       F.explode(F.sequence(F.lit(0).cast("long"), last_piece)).alias("_p"))
              .repartition(parts, user, day, "_p"))
    size = F.least(F.col("n") - F.col("_p") * F.lit(piece_rows), F.lit(piece_rows))
    expanded = pieces.select(user, day, "prev_day", "_p",
                             F.explode(F.sequence(F.lit(1).cast("long"), size)).alias("_i"))
    prev = F.when((F.col("_p") == 0) & (F.col("_i") == 1), F.col("prev_day")).otherwise(F.col(day))
    return expanded.select(user, day, prev.alias("prev_day"),
                           F.datediff(F.col(day), prev).cast("int").alias("gap_days"))
