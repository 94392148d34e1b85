"""Schemas of the shop's tables, raw as delivered and after cleaning.

Raw tables carry dates and event times as text; nothing is validated or
deduplicated.  Reading with these schemas (instead of inferring) fixes the
types at the boundary and lets the Parquet reader prune every unused column.
"""

from __future__ import annotations

from pyspark.sql import types as T

TABLE_NAMES = ("offers", "campaigns", "calendar_days", "shoppers", "products",
               "order_rows", "user_actions")

RAW_SCHEMAS: dict[str, T.StructType] = {
    "offers": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("offer_name", T.StringType()),
    ]),
    "campaigns": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("campaign_name", T.StringType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
    ]),
    "calendar_days": T.StructType([
        T.StructField("date", T.StringType()),
    ]),
    "shoppers": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("date_of_birth", T.StringType()),
        T.StructField("signup_ts", T.TimestampType()),
    ]),
    "products": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DecimalType(12, 2)),
    ]),
    "order_rows": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("offer_id", T.LongType()),
        T.StructField("campaign_id", T.LongType()),
    ]),
    "user_actions": T.StructType([
        T.StructField("action_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("action_type", T.StringType()),
        T.StructField("action_timestamp", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("campaign_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]),
    # Past full loads of the two dimensions, one after the other in one table.
    "shopper_loads": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("gender", T.StringType()),
        T.StructField("date_of_birth", T.StringType()),
    ]),
    "product_loads": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DecimalType(12, 2)),
    ]),
}


def _retype(schema: T.StructType, changes: dict[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(f.name, changes.get(f.name, f.dataType), f.nullable)
                         for f in schema.fields])


# After cleaning, text dates are DATEs and event times TIMESTAMPs (NULL when
# the text was not valid); every other column is unchanged.
CLEAN_SCHEMAS: dict[str, T.StructType] = {
    "offers": RAW_SCHEMAS["offers"],
    "campaigns": _retype(RAW_SCHEMAS["campaigns"],
                         {"start_date": T.DateType(), "end_date": T.DateType()}),
    "calendar_days": T.StructType([T.StructField("date", T.DateType()),
                                   T.StructField("day_text", T.StringType())]),
    "shoppers": _retype(RAW_SCHEMAS["shoppers"], {"date_of_birth": T.DateType()}),
    "products": RAW_SCHEMAS["products"],
    "order_rows": _retype(RAW_SCHEMAS["order_rows"], {"date": T.DateType()}),
    "shopper_loads": RAW_SCHEMAS["shopper_loads"],
    "product_loads": RAW_SCHEMAS["product_loads"],
    "user_actions": _retype(RAW_SCHEMAS["user_actions"], {"action_timestamp": T.TimestampType()}),
}
