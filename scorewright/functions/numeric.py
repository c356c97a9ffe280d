"""Rounding and guarded arithmetic shared by every module.

Spark's ``round`` on a double works on the binary value and other engines differ,
so results rounded to a few decimals must not depend on the engine. Two helpers give
one rule, half away from zero:

* :func:`round_ratio` rounds an exact ratio of two integer-valued columns (counts,
  cents, days) with integer arithmetic, so ties are decided exactly.
* :func:`round_half_away` rounds a double, adding a tiny epsilon so that values that
  are ties in exact arithmetic but land one ulp below in binary still round away.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tolerance, in units of the last kept digit, for ties that binary doubles miss.
TIE_EPSILON = 1e-7

WIDE = "decimal(38,0)"


def round_half_away(col: Column, digits: int) -> Column:
    """Round a double to ``digits`` decimals, halves away from zero."""
    scale = float(10**digits)
    x = col.cast("double")
    mag = F.floor(F.abs(x) * F.lit(scale) + F.lit(0.5 + TIE_EPSILON)) / F.lit(scale)
    return F.when(x < 0, -mag).otherwise(mag)


def round_ratio(num: Column, den: Column, digits: int) -> Column:
    """Round ``num / den`` of two integer-valued columns exactly, halves away from zero.

    NULL when either side is NULL or ``den`` is 0. Operands are widened to 38-digit
    decimals, so sums of cents over very large ledgers cannot overflow; the quotient
    is the rounded value times ``10**digits`` and always fits a long.
    """
    n = num.cast(WIDE)
    d = den.cast(WIDE)
    scale = F.lit(2 * 10**digits).cast(WIDE)
    top = F.abs(n) * scale + F.abs(d)
    bottom = F.abs(d) * F.lit(2).cast(WIDE)
    mag = F.call_function("div", top, bottom).cast("double") / F.lit(float(10**digits))
    negative = (n < 0) != (d < 0)
    return (
        F.when(d.isNull() | n.isNull() | (d == 0), F.lit(None).cast("double"))
        .when(negative & (mag != 0), -mag)
        .otherwise(mag)
    )


def cents(amount: Column) -> Column:
    """A money column as an exact integer count of cents (38-digit decimal)."""
    return (amount.cast("decimal(38,2)") * F.lit(100)).cast(WIDE)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when ``den`` is NULL or 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def finite_or_null(col: Column) -> Column:
    """The value as a double, with NaN and infinities turned into NULL."""
    x = col.cast("double")
    return F.when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(x)
