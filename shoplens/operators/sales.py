"""Priced sales groups: net sales of placed order rows, pre-aggregated.

Net amount is linear in a line's gross amount for every offer rule, so the
rows are first summed per (product_id, offer_id, order-side keys) - quantity,
priced lines and rows - and only those sums are joined to products and
offers and priced.  The fact table is therefore combined map-side before any
shuffle, a best-selling product carrying a large share of all rows becomes a
handful of rows, and the joins see at most one row per product, offer and key.
The result is exact: sum(q x p x f - d) = p x f x sum(q) - d x lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.numbers import round_money
from shoplens.functions.pricing import STANDARD_PRICING, OfferPricing

PLACED = "placed"


def placed_rows(orders: DataFrame) -> DataFrame:
    """Order rows whose status is exactly ``placed``."""
    return orders.filter(F.col("status") == F.lit(PLACED))


def sales_groups(orders: DataFrame, products: DataFrame, offers: DataFrame,
                 keys: Sequence[str] = (), product_cols: Sequence[str] = (),
                 pricing: OfferPricing = STANDARD_PRICING, keep_offerless: bool = False,
                 placed_only: bool = True) -> DataFrame:
    """Scaled net amounts per (keys, product attributes, offer_name).

    ``orders`` are cleaned order rows (``keys`` may be any of their columns
    or columns the caller derived); rows must have a product in ``products``.
    Rows whose offer is NULL or unknown are dropped, or kept at full price
    with a NULL ``offer_name`` when ``keep_offerless``.

    Columns: keys, product_cols, offer_name, ``net_scaled`` (``pricing.scale``
    times the exact net, NULL when no line had a price and quantity) and
    ``sales_rows`` (number of order rows).
    """
    rows = placed_rows(orders) if placed_only else orders
    pre = (rows.groupBy("product_id", "offer_id", *keys)
           .agg(F.sum("quantity").alias("_qty"),
                F.count("quantity").alias("_qty_rows"),
                F.count(F.lit(1)).alias("sales_rows")))
    prod = products.select(F.col("id").alias("product_id"), F.col("price").alias("_price"),
                           *product_cols)
    joined = pre.join(prod, "product_id")
    off = offers.select(F.col("id").alias("offer_id"), "offer_name")
    joined = joined.join(off, "offer_id", "left" if keep_offerless else "inner")
    gross = F.col("_qty").cast("decimal(20,0)") * F.col("_price")
    net = pricing.scaled_amount(gross, F.col("_qty_rows"), F.col("offer_name"))
    return joined.select(*keys, *[c for c in product_cols if c not in keys], "offer_name",
                         net.alias("net_scaled"), "sales_rows")


def net_total(pricing: OfferPricing = STANDARD_PRICING, value: Column | None = None) -> Column:
    """Aggregate: exact sum of scaled net amounts, back in money, rounded to cents."""
    v = F.col("net_scaled") if value is None else value
    return round_money(pricing.unscale(F.sum(v)))


def net_total_or_zero(pricing: OfferPricing = STANDARD_PRICING, value: Column | None = None) -> Column:
    return F.coalesce(net_total(pricing, value), F.lit(0).cast("decimal(32,2)"))
