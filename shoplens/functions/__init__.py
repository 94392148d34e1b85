"""Column expressions shared by the analyses."""

from shoplens.functions.ages import AS_OF_DATE, age_band, age_years
from shoplens.functions.dates import parse_day, parse_event_time
from shoplens.functions.numbers import change_percent, percent, round_money, to_double
from shoplens.functions.pricing import EXACT_THIRDS_PRICING, STANDARD_PRICING, OfferPricing

__all__ = [
    "AS_OF_DATE", "age_band", "age_years", "parse_day", "parse_event_time",
    "change_percent", "percent", "round_money", "to_double",
    "EXACT_THIRDS_PRICING", "STANDARD_PRICING", "OfferPricing",
]
