"""Sums and ratios. Hours and monetary amounts are summed as decimals, so totals don't depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.conventions import HOURS_PER_YEAR

# Types for sums of hours or money, and for sums of hours times a rate, respectively.
AMOUNT_TYPE = "decimal(20,2)"
REVENUE_TYPE = "decimal(24,4)"
# Holds a two-decimal percentage of a two-decimal amount without rounding.
EXACT_SHARE_TYPE = "decimal(26,6)"


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str, data_type: str = AMOUNT_TYPE) -> Column:
    """Sum the non-null values, returning null if there are none."""
    return F.sum(value).cast(data_type)


def sum_or_zero(value: Column | str, data_type: str = AMOUNT_TYPE) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce_zero(F.sum(value)).cast(data_type)


def clip_at_zero(value: Column) -> Column:
    """Replace negative values with 0. Unlike ``greatest``, this preserves nulls."""
    return F.when(value < 0, 0).otherwise(value)


def _as_double(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("double")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient, or null if the denominator is 0."""
    return F.try_divide(_as_double(numerator), _as_double(denominator))


def margin_pct(revenue: Column | str, cost: Column | str) -> Column:
    """Return profit as a percentage of revenue, or null if revenue is 0 or null."""
    return 100 * safe_divide(_as_double(revenue) - _as_double(cost), revenue)


def annual_to_hourly(annual_amount: Column | str) -> Column:
    """Convert an annual salary to an hourly rate, or a sum of hours times salary to labor cost, without rounding."""
    return _as_double(annual_amount) / HOURS_PER_YEAR
