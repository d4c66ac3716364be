"""Money arithmetic: cost per mile and fuel surcharge formulas, all in doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(x: Column) -> Column:
    """``x`` when it is a finite number, else null (NaN and infinities become null)."""
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def per_mile(charge: Column, miles: Column) -> Column:
    """Charge divided by miles; null for a zero or null divisor or a non-finite result."""
    return finite_or_null(F.try_divide(charge, miles))


def per_mile_cents(charge: Column, miles: Column) -> Column:
    """Cost per mile rounded to whole cents, halves away from zero.

    Computed as round(100 * charge / miles) / 100 in double arithmetic; null when
    the ratio is not a finite number.
    """
    hundredfold = finite_or_null(F.try_divide(F.lit(100.0) * charge, miles))
    return F.round(hundredfold) / F.lit(100.0)


def scenario_surcharge(price: Column, base_price: float | Column, mpg: float | Column) -> Column:
    """Surcharge per mile of a scenario: (price - base price) / miles per gallon.

    Not floored at zero: a price below the base gives a negative surcharge.
    """
    base = base_price if isinstance(base_price, Column) else F.lit(float(base_price))
    per_gallon = mpg if isinstance(mpg, Column) else F.lit(float(mpg))
    return (price - base) / per_gallon


def schedule_surcharge(price: Column, base_price: float | Column, mpg: float | Column, round_up_cents: bool) -> Column:
    """A shipper schedule: (price - base) / mpg, optionally rounded up to the next cent.

    The ceiling acts on the double result, so price 2.06 with (1.22, 6) gives 0.15.
    """
    fsc = scenario_surcharge(price, base_price, mpg)
    if round_up_cents:
        return F.ceil(fsc * F.lit(100.0)).cast("double") / F.lit(100.0)
    return fsc
