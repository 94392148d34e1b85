"""Offer pricing: the net amount of an order line after its offer.

gross = quantity x price.  Each rule names an offer exactly (case and blanks
matter) and either multiplies gross by a factor or subtracts a flat amount
once per line; any other name, or no offer, leaves gross unchanged.  A NULL
quantity or price gives a NULL amount, which sums skip.

Factors may be fractions such as exactly two thirds.  Amounts are then
carried multiplied by the least common denominator of all factors
(``OfferPricing.scale``), summed exactly, and divided once at the end, so no
repeating decimal is ever cut off.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

GROSS_TYPE = "decimal(22,2)"
NET_TYPE = "decimal(24,4)"


@dataclass(frozen=True)
class OfferRule:
    offer_name: str
    factor: Fraction = Fraction(1)
    deduction: int = 0


@dataclass(frozen=True)
class OfferPricing:
    rules: tuple[OfferRule, ...]

    @property
    def scale(self) -> int:
        """Least common denominator of the rule factors."""
        return math.lcm(*(r.factor.denominator for r in self.rules)) if self.rules else 1

    def offer_names(self) -> list[str]:
        return [r.offer_name for r in self.rules]

    def rule_for(self, name: str | None) -> OfferRule | None:
        for r in self.rules:
            if r.offer_name == name:
                return r
        return None

    def _scaled_factor(self, rule: OfferRule | None) -> Column:
        """scale x factor, a whole number because scale is the common denominator."""
        f = Fraction(1) if rule is None else rule.factor
        return F.lit(f.numerator * (self.scale // f.denominator)).cast("decimal(10,0)")

    def scaled_amount(self, gross: Column, rows: Column, offer_name: Column) -> Column:
        """``scale`` x net for ``rows`` lines whose gross amounts sum to ``gross``.

        Net is linear in gross for every rule: factor x gross - deduction per
        line.  That lets callers pre-aggregate gross and line counts per
        product and offer before any join, and price the aggregate exactly.
        """
        expr = None
        for r in self.rules:
            value = gross * self._scaled_factor(r)
            if r.deduction:
                value = value - rows * F.lit(r.deduction * self.scale)
            cond = offer_name == F.lit(r.offer_name)
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
        default = gross * self._scaled_factor(None)
        return default if expr is None else expr.otherwise(default)

    def net_amount(self, quantity: Column, price: Column, offer_name: Column) -> Column:
        """Exact net amount of one line as ``decimal(24,4)``."""
        g = gross_amount(quantity, price)
        return self.unscale(self.scaled_amount(g, F.lit(1), offer_name)).cast(NET_TYPE)

    def unscale(self, scaled_sum: Column) -> Column:
        """Turn a sum of scaled amounts back into money."""
        return scaled_sum if self.scale == 1 else scaled_sum / F.lit(self.scale).cast("decimal(10,0)")


def gross_amount(quantity: Column, price: Column) -> Column:
    """quantity x price, exactly, as ``decimal(22,2)``."""
    return (quantity.cast("decimal(10,0)") * price).cast(GROSS_TYPE)


# The offer rules of the sales analyses, by exact offer name:
# 50%_off and Buy_one_get_one_free halve the line, 500_off takes 500 off the
# line once, 25%_discount takes a quarter off, Buy_two_get_one_free charges
# 0.67 of the line.
STANDARD_PRICING = OfferPricing((
    OfferRule("50%_off", Fraction(1, 2)),
    OfferRule("Buy_one_get_one_free", Fraction(1, 2)),
    OfferRule("500_off", Fraction(1), 500),
    OfferRule("25%_discount", Fraction(3, 4)),
    OfferRule("Buy_two_get_one_free", Fraction(67, 100)),
))

# The same rules with Buy_two_get_one_free at exactly two thirds, as the
# per-category campaign comparison prices it.
EXACT_THIRDS_PRICING = OfferPricing((
    OfferRule("50%_off", Fraction(1, 2)),
    OfferRule("Buy_one_get_one_free", Fraction(1, 2)),
    OfferRule("500_off", Fraction(1), 500),
    OfferRule("25%_discount", Fraction(3, 4)),
    OfferRule("Buy_two_get_one_free", Fraction(2, 3)),
))
