"""Money arithmetic and display on exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(12,2)"
MONEY_SUM = "decimal(22,2)"
PERCENT = "decimal(12,2)"
RATE = "decimal(5,2)"


def money(col: Column | str) -> Column:
    return F.col(col).cast(MONEY) if isinstance(col, str) else col.cast(MONEY)


def percent_of(part: Column, whole: Column, zero_as: Column | None = None) -> Column:
    """round(part / whole * 100, 2), half away from zero, in exact decimals.

    Multiplying before dividing keeps twelve exact fractional digits before
    the final rounding. `zero_as` is returned when `whole` is zero or NULL
    (NULL when omitted); ANSI mode would otherwise fail on the division.
    """
    value = F.round((part * F.lit(100)) / whole, 2).cast(PERCENT)
    guarded = F.when(whole != 0, value)
    return guarded if zero_as is None else F.coalesce(guarded, zero_as.cast(PERCENT))


def positive_percent_of(part: Column, whole: Column) -> Column:
    """Percent when `whole` > 0, else 0.00 (the dashboard rule)."""
    value = F.round((part * F.lit(100)) / whole, 2).cast(PERCENT)
    return F.when(whole > 0, value).otherwise(F.lit(0).cast(PERCENT))


def _group_indian(digits: Column) -> Column:
    # Last three digits, then groups of two: 1234567 -> 12,34,567.
    return F.regexp_replace(digits, r"(\d)(?=(\d\d)*\d{3}$)", "$1,")


def indian_rupees(col: Column) -> Column:
    """Whole rupees, rounded half away from zero, Indian digit grouping."""
    whole = F.round(col, 0).cast("decimal(38,0)")
    digits = F.abs(whole).cast("string")
    sign = F.when(whole < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(col.isNotNull(), F.concat(sign, _group_indian(digits)))


def indian_amount(col: Column) -> Column:
    """Two decimals with Indian digit grouping: 1234567.5 -> 12,34,567.50."""
    cents = F.round(col, 2).cast("decimal(38,2)")
    text = F.abs(cents).cast("string")
    integer = F.substring_index(text, ".", 1)
    fraction = F.substring_index(text, ".", -1)
    sign = F.when(cents < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(col.isNotNull(),
                  F.concat(sign, _group_indian(integer), F.lit("."), fraction))
