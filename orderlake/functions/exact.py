"""Exact decimal aggregation and half-away-from-zero rounding.

Money is stored as doubles, but sums and means are taken over exact decimals
so that rounding to cents does not depend on floating-point summation order.
Means and percentages are rounded with integer arithmetic on unscaled values,
which avoids the double rounding of a decimal quotient.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale used for exact money: the feeds write two decimals; six keep any
# double produced by adding two such values exact after rounding.
MONEY_SCALE = 6


def exact_money(c: Column) -> Column:
    """A money double as an exact decimal (shortest repr, rounded at 6 places)."""
    return c.cast(f"decimal(24,{MONEY_SCALE})")


def unscaled(c: Column, scale: int) -> Column:
    """An exact decimal (or integer) of the given scale as an integer count of units."""
    return (c * F.lit(10**scale)).cast("decimal(38,0)")


def rounded_money(total: Column, places: int = 2) -> Column:
    """Round an exact decimal sum half away from zero and return a double."""
    return F.round(total, places).cast("double")


def rounded_ratio(numer_units: Column, numer_scale: int, denom: Column, places: int) -> Column:
    """round_half_away(numer / denom, places) as a double, computed exactly.

    ``numer_units`` is the numerator as an integer count of 10**-numer_scale
    units, ``denom`` a positive integer count.  NULL when either is NULL or the
    count is zero.
    """
    if places >= numer_scale:
        m = numer_units * F.lit(10 ** (places - numer_scale))
        d = denom.cast("decimal(38,0)")
    else:
        m = numer_units
        d = denom.cast("decimal(38,0)") * F.lit(10 ** (numer_scale - places))
    twice = (F.lit(2) * d).cast("decimal(38,0)")
    q = (F.lit(2) * F.abs(m) + d).cast("decimal(38,0)")
    # Integer division without a rounded quotient: subtract the remainder first.
    q = ((q - F.pmod(q, twice)) / twice).cast("decimal(38,0)")
    signed = F.when(m < 0, -q).otherwise(q)
    return F.when(denom > 0, (signed / F.lit(10**places)).cast("double"))
