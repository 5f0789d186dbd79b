"""Round and sum monetary amounts so that totals are exact to the cent in any row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(38, 2)
ONE_CENT = 0.01

# Ten fewer digits than ``MONEY``, so ten billion amounts can be summed without overflow.
_SUMMABLE_MONEY = DecimalType(28, 2)


def round_half_away(value: Column, places: int) -> Column:
    """Scale the double, round halves away from zero, and scale back.

    This is how SQL engines round doubles: 1.005 is stored just below the midpoint and gives 1.0.
    ``F.round(value, places)`` rounds the decimal representation instead and would give 1.01.
    """
    scale = 10.0**places
    return F.round(value * scale) / scale


def round_half_even(value: Column, places: int) -> Column:
    """Scale the double, round half to even (banker's rounding), and scale back."""
    scale = 10.0**places
    return F.bround(value * scale) / scale


def line_revenue(price: Column, units: Column) -> Column:
    """Return price times units, rounded to the cent, or null if either is null."""
    return round_half_away(price * units, 2)


def to_cents(amount: Column) -> Column:
    """Convert an amount to whole cents. The result is still a double."""
    return F.rint(amount * 100)


def to_money_decimal(amount: Column | str) -> Column:
    """Cast a rounded amount to a decimal, so it can be summed without floating-point error."""
    return (F.col(amount) if isinstance(amount, str) else amount).cast(MONEY)


def try_to_money_decimal(amount: str) -> Column:
    """Cast like ``to_money_decimal``, but return null for an amount too large to sum safely."""
    return F.col(amount).try_cast(_SUMMABLE_MONEY)


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_money(amount: Column | str) -> Column:
    """Sum the non-null rounded amounts exactly and return a double, or 0 if there are none."""
    return sum_or_zero(to_money_decimal(amount)).cast("double")
