"""Operators checked against brute-force answers on small hand-built rows."""

import datetime as dt
from collections import Counter

from shoplens.operators.gaps import row_gaps


def _brute_gaps(rows):
    """Per user, sort rows by day; each row follows the row before it."""
    out = Counter()
    by_user = {}
    for user, day in rows:
        by_user.setdefault(user, []).append(day)
    for user, days in by_user.items():
        days.sort()
        for i, d in enumerate(days):
            prev = days[i - 1] if i else None
            out[(user, d, prev, (d - prev).days if prev else None)] += 1
    return out


def test_row_gaps_split_hot_days_into_pieces(spark):
    d = dt.date
    rows = ([(1, d(2024, 1, 1))] * 7 + [(1, d(2024, 1, 3))] + [(1, d(2024, 1, 9))] * 5
            + [(2, d(2024, 2, 2))] + [(3, d(2024, 3, 1))] * 3 + [(3, d(2024, 3, 2))] * 2)
    df = spark.createDataFrame(rows, "user_id long, day date")
    for piece_rows in (1, 2, 3, 1000):
        got = Counter(tuple(r) for r in row_gaps(df, piece_rows=piece_rows).collect())
        assert got == _brute_gaps(rows), piece_rows
