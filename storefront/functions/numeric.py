"""Exact decimal arithmetic for rates and means.

Ratios are computed on decimals so that half-way values round up exactly
(29 of 200 is 0.15), and division by zero yields NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(16,2)"


def rounded_money(value: Column) -> Column:
    """Round half up to two decimals."""
    return value.cast(MONEY)


def _whole_quotient(numerator: Column, denominator: Column) -> Column:
    """Whole-number division, truncated toward zero; NULL when the denominator is zero."""
    return F.call_function("div", numerator, F.nullif(denominator, F.lit(0)))


def rate(numerator: Column, denominator: Column, scale: int = 1) -> Column:
    """``numerator / denominator * scale`` as decimal(16,2), rounded half up.

    NULL when either side is NULL or the denominator is zero.  The division is
    done on whole numbers, so no digit is lost before the rounding.
    """
    num = numerator.cast("decimal(24,2)") * F.lit(200 * scale)
    den = denominator.cast("decimal(24,2)")
    hundredths = _whole_quotient(F.abs(num) + F.abs(den), F.abs(den) * F.lit(2))
    sign = F.when((num < 0) != (den < 0), -1).otherwise(1)
    return (hundredths * sign * F.lit(1).cast("decimal(3,2)") / 100).cast(MONEY)


def truncated_mean(total: Column, count: Column, divisor: int = 1) -> Column:
    """Mean ``total / count / divisor`` truncated toward zero to bigint."""
    return _whole_quotient(total.cast("decimal(28,0)"), count.cast("decimal(20,0)") * F.lit(divisor)).cast("bigint")
