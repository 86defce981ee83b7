"""Business metrics derived from typed columns. Monetary amounts use decimals for exact sums."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(24,2)"

# Exclusive upper bound on the incurred amount for each claim severity. MAX_SEVERITY is unbounded.
SEVERITY_THRESHOLDS = {"LOW": 5_000, "MEDIUM": 20_000, "HIGH": 50_000}
MAX_SEVERITY = "CRITICAL"


def money_or_zero(amount: Column | str) -> Column:
    """Cast ``amount`` to ``MONEY_TOTAL_TYPE``, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL_TYPE)


def total(amount: Column | str) -> Column:
    """Return the exact sum of ``amount``, or 0 if the group has no non-null values."""
    return money_or_zero(F.sum(amount))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def rounded_quotient(
    dividend: Column, divisor: Column, precision: int, scale: int
) -> Column:
    """Divide non-negative decimals with half-up rounding; return null if ``divisor`` is 0.

    Uses integer division to avoid double rounding: decimal division already rounds, and rounding
    its result again can be off by one in the last digit.
    """
    scale_factor = 10**scale
    scaled_quotient = F.call_function(
        "div", dividend * (2 * scale_factor) + divisor, F.nullifzero(divisor) * 2
    )
    return (scaled_quotient * F.lit(Decimal(1) / scale_factor)).try_cast(
        f"decimal({precision},{scale})"
    )


def hours_since_midnight_of(start_date: Column, timestamp: Column) -> Column:
    """Return the whole hours from 00:00 on ``start_date`` to ``timestamp``."""
    return F.datediff(timestamp, start_date) * 24 + F.hour(timestamp)


def classify_severity(incurred_amount: Column) -> Column:
    """Classify claim severity by incurred amount. Null amounts get the highest severity."""
    severity_cases = (
        F.when(incurred_amount < threshold, label)
        for label, threshold in SEVERITY_THRESHOLDS.items()
    )
    return F.coalesce(*severity_cases, F.lit(MAX_SEVERITY))


def full_name(first_name: Column, last_name: Column) -> Column:
    """Concatenate first and last name with a space; return null if either is null."""
    return F.concat(first_name, F.lit(" "), last_name)
