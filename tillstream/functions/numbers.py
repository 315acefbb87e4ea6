"""Strict parsers for monetary amounts and unit counts. Amounts are decimals, so sums do not depend on row order."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"

_SIMPLE_AMOUNT_PATTERN = r"^-?\d{1,15}(\.\d+)?\z"
_AMOUNT_PATTERN = r"^-?\d+(\.\d+)?([eE][+-]?\d+)?\z"
_AMOUNT_LIMIT = 10**15
_COUNT_PATTERN = r"^-?\d{1,9}\z"


def parse_amount(text: Column) -> Column:
    """Parse an amount, rounding to cents with ties away from zero. Return null if invalid or ``abs >= 10^15``."""
    rounded_amount = text.try_cast(MONEY)
    return (
        F.when(text.rlike(_SIMPLE_AMOUNT_PATTERN), rounded_amount)
        .when(~text.rlike(_AMOUNT_PATTERN), None)
        # Check for near-zero values as doubles first, because rounding 1e-999999999 as a decimal would stall the task.
        .when(F.abs(text.try_cast("double")) < 0.001, 0)
        .when(F.abs(text.try_cast("decimal(38,18)")) < _AMOUNT_LIMIT, rounded_amount)
    )


def parse_amount_or_zero(text: Column) -> Column:
    return F.zeroifnull(parse_amount(text))


def parse_count(text: Column) -> Column:
    """Parse an integer of up to nine digits, returning null for any other input."""
    return F.when(text.rlike(_COUNT_PATTERN), text.try_cast("long"))


def in_range(value: Column, interval: str) -> Column:
    """Return whether a value lies in an interval such as ``[10,100)`` or ``(-inf,5]``."""
    if interval[0] not in "[(" or interval[-1] not in "])":
        raise ValueError(f"{interval!r} is not an interval such as [10,100)")
    lower, upper = (
        F.lit(float(bound) if "inf" in bound else Decimal(bound))
        for bound in interval[1:-1].split(",")
    )
    meets_lower_bound = value >= lower if interval[0] == "[" else value > lower
    meets_upper_bound = value <= upper if interval[-1] == "]" else value < upper
    return meets_lower_bound & meets_upper_bound


def sum_money(amount: Column | str) -> Column:
    """Sum amounts or partial totals, returning 0 if there are no non-null values."""
    return F.zeroifnull(F.sum(amount)).cast(MONEY_TOTAL)
