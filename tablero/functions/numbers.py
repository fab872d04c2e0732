"""Lenient number parsing and exact rounding rules.

Shares of counts are rational numbers; rounding them in floating point makes
ties such as 6.25 land on either side depending on the engine.  These helpers
round the exact ratio with integer arithmetic instead:

* ``ratio_half_up``   halves away from zero (the SQL metrics)
* ``ratio_half_even`` halves to even (the survey metrics)
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, digits with an optional fraction (or a bare fraction), and
# an optional exponent.  Anything else, including NaN and Infinity, is not a number.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def lenient_double(col: Column) -> Column:
    """Cell text to double after trimming spaces; NULL unless it is a plain
    decimal number (so ``'30d'``, ``'NaN'`` and blanks give NULL)."""
    text = F.trim(col)
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def _floor_div(a: Column, b: Column) -> Column:
    """Floor of a / b for b > 0, exact for integral and decimal inputs."""
    return (a - F.pmod(a, b)) / b


def ratio_half_up(num: Column, den: Column, dp: int, scale: int = 1) -> Column:
    """round(scale * num / den, dp) with halves away from zero; NULL when
    den is 0 or NULL.  ``num``, ``den`` are integral or decimal."""
    factor = 10 ** dp
    n = F.abs(num) * (2 * factor * scale) + F.abs(den)
    d = F.abs(den) * 2
    magnitude = _floor_div(n, d).cast("double")
    signed = F.when((num < 0) != (den < 0), -magnitude).otherwise(magnitude)
    return F.when(den != 0, signed / factor)


def ratio_half_even(num: Column, den: Column, dp: int, scale: int = 1) -> Column:
    """round(scale * num / den, dp) with halves to even, for num >= 0 and
    den > 0; NULL when den is 0 or NULL."""
    factor = 10 ** dp
    scaled = num * (factor * scale)
    q = _floor_div(scaled, den)
    twice_rest = (scaled - q * den) * 2
    bumped = (F.when(twice_rest > den, q + 1)
              .when((twice_rest == den) & (F.pmod(q, F.lit(2)) == 1), q + 1)
              .otherwise(q))
    return F.when(den > 0, bumped.cast("double") / factor)


def round_half_up(col: Column, dp: int) -> Column:
    """Round a double with halves away from zero (on its decimal form)."""
    return F.round(col, dp)


def round_half_even(col: Column, dp: int) -> Column:
    """Round a double with halves to even (on its decimal form)."""
    return F.bround(col, dp)
