"""Column expressions: strict dates, ages and bands, offer pricing, exact percentages."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shoplens.functions.ages import age_band, age_years
from shoplens.functions.dates import parse_day, parse_event_time
from shoplens.functions.numbers import change_percent, money_per, percent
from shoplens.functions.pricing import EXACT_THIRDS_PRICING, STANDARD_PRICING, gross_amount


def test_parse_day_accepts_only_real_days_in_layout(spark):
    texts = ["2024-03-05", "2024-02-29", "2023-02-29", "0000-00-00", "20230305", "", "2024-3-05",
             "12/03/1990", "1987-02-30", " 2024-03-05", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_day("t").alias("d")).collect()]
    assert got == [dt.date(2024, 3, 5), dt.date(2024, 2, 29)] + [None] * 9


def test_parse_event_time_keeps_microseconds_and_reads_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        texts = ["2023-01-01 10:00:00", "2023-01-01 10:00:00.5", "2023-01-01 10:00:00.123456",
                 "2023-02-29 10:15:00", "0000-00-00 00:00:00", "n/a", "", "2023-01-01 25:00:00",
                 "2023-01-01 10:00:00.1234567", None]
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        got = [r.us for r in df.select(F.unix_micros(parse_event_time("t")).alias("us")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    base = 1672567200000000  # 2023-01-01 10:00:00 UTC
    assert got == [base, base + 500000, base + 123456] + [None] * 7


def test_age_counts_completed_birthdays(spark):
    dobs = [("1993-06-30", 31), ("1993-07-01", 30), ("1964-06-30", 60), ("2006-07-01", 17),
            ("2000-02-29", 24)]
    df = spark.createDataFrame([(dt.date.fromisoformat(d),) for d, _ in dobs], "d date")
    got = [r.a for r in df.select(age_years("d").alias("a")).collect()]
    assert got == [a for _, a in dobs]
    leap = spark.createDataFrame([(dt.date(2000, 2, 29), dt.date(2018, 2, 28)), (dt.date(2000, 2, 29), dt.date(2018, 3, 1))],
                                 "d date, ref date")
    assert [r.a for r in leap.select(age_years("d", F.col("ref")).alias("a")).collect()] == [17, 18]


def test_age_bands_and_fallback(spark):
    ages = [17, 18, 30, 31, 60, 61, None]
    df = spark.createDataFrame([(a,) for a in ages], "a int")
    rows = df.select(age_band("a").alias("f"), age_band("a", fallback="60+").alias("s")).collect()
    assert [r.f for r in rows] == [None, "18-30", "18-30", "31-40", "51-60", "60+", None]
    assert [r.s for r in rows] == ["60+", "18-30", "18-30", "31-40", "51-60", "60+", "60+"]


def test_standard_pricing_per_line(spark):
    cases = [(2, "10.00", "50%_off", "10.0000"), (7, "100.00", "Buy_one_get_one_free", "350.0000"),
             (1, "100.00", "500_off", "-400.0000"), (3, "100.00", "25%_discount", "225.0000"),
             (3, "100.00", "Buy_two_get_one_free", "201.0000"), (1, "100.00", "50%_OFF", "100.0000"),
             (1, "100.00", None, "100.0000"), (None, "100.00", "50%_off", None)]
    df = spark.createDataFrame([(q, Decimal(p), o) for q, p, o, _ in cases], "q int, p decimal(12,2), o string")
    got = [r.n for r in df.select(STANDARD_PRICING.net_amount(F.col("q"), F.col("p"), F.col("o")).alias("n")).collect()]
    assert got == [None if e is None else Decimal(e) for *_, e in cases]


def test_exact_thirds_sum_rounds_once(spark):
    # Three lines of 0.01 at two thirds: exactly 0.02, where per-line 0.0067 would give 0.02 too,
    # but 1000 lines of 0.01 give 6.67 exactly two thirds versus 6.70 at 0.67.
    df = spark.createDataFrame([(1, Decimal("0.01"), "Buy_two_get_one_free")] * 1000, "q int, p decimal(12,2), o string")
    scaled = EXACT_THIRDS_PRICING.scaled_amount(gross_amount(F.col("q"), F.col("p")), F.lit(1), F.col("o"))
    total = df.agg(F.round(EXACT_THIRDS_PRICING.unscale(F.sum(scaled)), 2).alias("t")).first().t
    assert total == Decimal("6.67")


def test_percent_rounds_half_away_without_double_rounding(spark):
    df = spark.createDataFrame([(Decimal("157847.51"), Decimal("88185.43"), 1, 8, 2, 3, -1, 8)],
                               "c decimal(32,2), p decimal(32,2), a long, b long, x long, y long, m long, n long")
    r = df.select(change_percent("c", "p").alias("chg"), percent("a", "b").alias("half"),
                  percent("x", "y").alias("third"), percent("m", "n").alias("neg"),
                  percent("a", F.lit(0)).alias("zero"), money_per(F.lit(Decimal("10.01")), F.lit(2)).alias("per")).first()
    assert r.chg == 78.99
    assert r.half == 12.5
    assert r.third == 66.67
    assert r.neg == -12.5
    assert r.zero is None
    assert r.per == 5.01
