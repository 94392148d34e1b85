"""A tiny shop, written as raw tables, with expected results worked out by hand.

All rows are made up for the tests.  They cover ties, negative amounts,
a shared product name, an empty calendar day and month, a user who never
clicks, an order outside the calendar and NULL users.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shoplens.sources.schemas import RAW_SCHEMAS

SIGNUP = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)

SHOPPERS = [
    (1, "Female", "1993-07-01"),   # 30 on 2024-06-30, one day short of 31
    (2, "Male", "1993-06-30"),     # turns 31 that day
    (3, "Female", "1964-06-30"),   # exactly 60
    (4, "Male", "2010-01-01"),     # a minor
    (5, None, None),
    (6, "Male", "1950-01-01"),
]
PRODUCTS = [
    (1, "Phone", "Tech", "1000"), (2, "Cable", "Tech", "100"), (3, "Cable", "Tech", "200"),
    (4, "Mouse", "Tech", "300"), (5, "Novel", "Books", "100"), (6, "Atlas", "Books", "50"),
]
OFFERS = [(1, "50%_off"), (2, "Buy_one_get_one_free"), (3, "500_off"), (4, "25%_discount"),
          (5, "Buy_two_get_one_free"), (6, "Free_shipping"), (7, "Never_used")]
CAMPAIGNS = [(i + 1, f"campaign_{i + 1}", f"{1995 + i}-03-01", f"{1995 + i}-05-31") for i in range(5)]
CALENDAR = ["2023-01-10", "2023-01-17", "2023-01-25", "2023-01-31", "2023-02-25", "2023-03-15",
            "2023-12-20", "2024-01-05"]
ACTIONS = [  # user, type, time, product, campaign
    (1, "website_visit", "2023-01-10 09:00:00", 1, 1),
    (1, "website_visit", "2023-01-10 09:01:00", 5, None),
    (1, "click", "2023-01-10 09:02:00", 1, None),
    (1, "click", "2023-01-10 09:02:00", 1, None),
    (1, "add_to_cart", "2023-01-10 09:03:00", 1, None),
    (1, "order", "2023-01-10 09:04:00", 1, None),
    (2, "click", "2023-01-10 08:00:00", 1, None),
    (2, "website_visit", "2023-01-10 09:00:00", 1, None),
    (3, "website_visit", "2023-01-10 09:00:00", 5, 1),
    (3, "add_to_cart", "2023-01-10 09:01:00", 5, None),
    (3, "order", "2023-01-10 09:02:00", 5, None),
    (4, "website_visit", "2023-01-10 09:00:00", None, None),
    (4, "click", "2023-01-10 09:01:00", 5, None),
    (4, "add_to_cart", "2023-01-10 09:02:00", 5, None),
    (5, "website_visit", "2023-01-10 09:00:00", 2, None),
    (6, "website_visit", "2023-01-10 09:00:00", 2, 1),
    (7, "click", "2023-01-10 09:00:00", 2, None),
    (99, "website_visit", "2023-01-10 09:00:00", 1, None),
    (99, "click", "2023-01-10 09:01:00", 1, None),
    (None, "website_visit", "2023-01-10 09:00:00", 1, None),
    (None, "click", "2023-01-10 09:01:00", 1, None),
]
ORDERS = [  # order, user, product, date, quantity, status, offer, campaign
    (1, 1, 1, "2023-01-10", 2, "placed", 1, 1),
    (2, 1, 2, "2023-01-17", 1, "placed", 3, None),
    (3, 1, 5, "2023-01-25", 3, "placed", 5, 1),
    (4, 1, 3, "2023-02-25", 7, "placed", 2, None),
    (5, 2, 4, "2023-12-20", 1, "placed", 6, None),
    (6, 2, 5, "2024-01-05", 4, "placed", 4, 2),
    (7, 1, 1, "2024-01-05", 1, "placed", None, None),
    (8, 4, 5, "2023-01-10", 2, "placed", 1, None),
    (9, 3, 1, "2023-01-10", 1, "cancelled", 1, None),
    (10, 3, 5, "2023-12-20", 1, "cancelled", None, None),
    (11, 5, 2, "2023-02-25", 1, "returned", 1, None),
    (12, 5, 5, "2023-06-01", 1, "placed", 6, None),
]


def write_shop(spark, folder: str) -> str:
    tables = {
        "shoppers": [(i, g, d, SIGNUP) for i, g, d in SHOPPERS],
        "products": [(i, n, c, Decimal(p)) for i, n, c, p in PRODUCTS],
        "offers": OFFERS,
        "campaigns": CAMPAIGNS,
        "calendar_days": [(d,) for d in CALENDAR],
        "user_actions": [(1000 + i, u, t, ts, p, c, dt.datetime.fromisoformat(ts).replace(tzinfo=dt.timezone.utc))
                         for i, (u, t, ts, p, c) in enumerate(ACTIONS)],
        "order_rows": ORDERS,
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


# Expected rows, worked out by hand from the definitions.
EXPECTED = {
    "funnel_overall": [("website_visit", 8, None, None), ("click", 4, 8, 50.0), ("order_cart", 2, 4, 50.0),
                       ("order_placed", 1, 2, 50.0)],
    "funnel_by_gender": [("Female", "website_visit", 2, None, None), ("Female", "click", 1, 2, 50.0),
                         ("Female", "order_cart", 1, 1, 0.0), ("Female", "order_placed", 1, 1, 0.0),
                         ("Male", "website_visit", 3, None, None), ("Male", "click", 2, 3, 33.33),
                         ("Male", "order_cart", 1, 2, 50.0), (None, "website_visit", 1, None, None)],
    "funnel_by_age_group": [("18-30", "website_visit", 1, None, None), ("18-30", "click", 1, 1, 0.0),
                            ("18-30", "order_cart", 1, 1, 0.0), ("18-30", "order_placed", 1, 1, 0.0),
                            ("31-40", "website_visit", 1, None, None), ("31-40", "click", 1, 1, 0.0),
                            ("51-60", "website_visit", 1, None, None), ("60+", "website_visit", 1, None, None),
                            (None, "website_visit", 2, None, None), (None, "click", 1, 2, 50.0),
                            (None, "order_cart", 1, 1, 0.0)],
    "funnel_by_campaign": [("Campaign", "website_visit", 3, None, None), ("Campaign", "click", 1, 3, 66.67),
                           ("Campaign", "order_cart", 1, 1, 0.0), ("Campaign", "order_placed", 1, 1, 0.0),
                           ("Non_Campaign", "website_visit", 4, None, None), ("Non_Campaign", "click", 3, 4, 25.0),
                           ("Non_Campaign", "order_cart", 2, 3, 33.33), ("Non_Campaign", "order_placed", 1, 2, 50.0)],
    "funnel_by_category": [("Books", "website_visit", 2, None, None), ("Books", "click", 1, 2, 50.0),
                           ("Books", "order_cart", 1, 1, 0.0), ("Books", "order_placed", 1, 1, 0.0),
                           ("Tech", "website_visit", 6, None, None), ("Tech", "click", 3, 6, 50.0),
                           ("Tech", "order_cart", 1, 3, 66.67), ("Tech", "order_placed", 1, 1, 0.0)],
    "sales_by_campaign": [("Campaign", 1501.0, 65.23), ("Non Campaign", 800.0, 34.77)],
    "category_sales_by_campaign": [("Books", 500.0, 200.0), ("Tech", 1000.0, 1600.0)],
    "sales_by_age_group": [("18-30", 1501.0, 65.23), ("31-40", 600.0, 26.08), ("60+", 200.0, 8.69)],
    "order_frequency": [("0-7 days", 1), ("31-60 days", 1), ("8-30 days", 2), ("more than 120 days", 1)],
    "monthly_category_sales": [("2023-01", "Books", 301.0), ("2023-01", "Tech", 600.0), ("2023-02", "Tech", 700.0),
                               ("2023-12", "Tech", 300.0), ("2024-01", "Books", 300.0)],
    "sales_by_category": [("Books", 701.0, 30.47), ("Tech", 1600.0, 69.53)],
    "top_products_by_category": [("Books", "Novel", 701.0), ("Tech", "Phone", 1000.0), ("Tech", "Cable", 300.0),
                                 ("Tech", "Mouse", 300.0)],
    "best_worst_product_by_category": [("Books", "Novel", "Novel"), ("Tech", "Phone", "Cable")],
    "monthly_sales_change": [("2023-01", 901.0, None, None), ("2023-02", 700.0, 901.0, -22.31),
                             ("2023-12", 300.0, 700.0, -57.14), ("2024-01", 300.0, 300.0, 0.0)],
    "monthly_status_rates": [("2023-01", 66.67, 16.67), ("2023-02", 50.0, 0.0), ("2023-03", 0.0, 0.0),
                             ("2023-12", 50.0, 50.0), ("2024-01", 100.0, 0.0)],
    "monthly_category_cancellation": [("2023-01", "Books", 0.0), ("2023-01", "Tech", 33.33), ("2023-02", "Tech", 0.0),
                                      ("2023-12", "Books", 100.0), ("2023-12", "Tech", 0.0), ("2024-01", "Books", 0.0),
                                      ("2024-01", "Tech", 0.0)],
    "monthly_cancellation_change": [("2023-01", 16.67, None, None), ("2023-02", 0.0, 16.67, -100.0),
                                    ("2023-03", 0.0, 0.0, None), ("2023-12", 50.0, 0.0, None),
                                    ("2024-01", 0.0, 50.0, -100.0)],
    "sales_by_offer": [("25%_discount", 300.0, 13.04), ("50%_off", 1100.0, 47.81), ("500_off", -400.0, -17.38),
                       ("Buy_one_get_one_free", 700.0, 30.42), ("Buy_two_get_one_free", 201.0, 8.74),
                       ("Free_shipping", 400.0, 17.38)],
    "monthly_retention": [("2023-01", 2, 1, 50.0), ("2023-02", 1, 0, 0.0), ("2023-12", 1, 0, 0.0),
                          ("2024-01", 2, 1, 50.0)],
}
