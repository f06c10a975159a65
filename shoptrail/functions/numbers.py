"""Exact rounding for monetary amounts and rates. Doubles alone would round some ties incorrectly."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# At or above this limit, doubles are too imprecise for exact cents to matter. Such amounts are
# misplaced ids rather than prices, and fall back to floating point to avoid overflow.
EXACT_AMOUNT_LIMIT = 1e12


def _to_decimal(amount: Column) -> Column:
    """Cast a double to the decimal it prints as, or null if its magnitude reaches the exact limit."""
    return F.when(F.abs(amount) < EXACT_AMOUNT_LIMIT, amount).cast("decimal(38,18)")


def exact_sum(amount: Column) -> Column:
    """Return a sum aggregate as a double, using exact decimal arithmetic for in-range amounts."""
    out_of_range_sum = F.sum(
        F.when(F.abs(amount) < EXACT_AMOUNT_LIMIT, 0.0).otherwise(amount)
    )
    return F.zeroifnull(F.sum(_to_decimal(amount)).cast("double")) + out_of_range_sum


def to_cents(amount: Column) -> Column:
    """Convert to whole cents as a double, rounding half away from zero. Sums are exact up to 2**53."""
    cents = (
        F.when(F.abs(amount) < EXACT_AMOUNT_LIMIT, amount).cast("decimal(15,2)") * 100
    )
    return F.coalesce(cents.cast("long").cast("double"), amount * 100)


def from_cents(cents: Column | str) -> Column:
    return F.try_divide(cents, F.lit(100))


def mean_price(price: Column) -> Column:
    """Return an exact mean aggregate, rounded to cents with ties away from zero."""
    exact_mean = F.round(F.avg(_to_decimal(price)), 2).cast("double")
    return F.when(F.max(F.abs(price)) < EXACT_AMOUNT_LIMIT, exact_mean).otherwise(
        F.round(F.avg(price), 2)
    )


def percentage(count: Column, total: Column) -> Column:
    """Return ``100 * count / total`` for two counts, rounded half up to 2 decimals; null if total is 0."""
    divisor = F.when(total != 0, total * 2)
    return F.call_function("div", count * 20_000 + total, divisor) / 100


def magnitude_bucket(value: Column) -> Column:
    """Return a log-scale bucket index, non-decreasing in ``value``, with about 1% relative width."""
    return F.floor(
        F.signum(value) * F.least(F.log1p(F.abs(value)), F.lit(1000.0)) * 100
    )
