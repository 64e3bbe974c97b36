"""Money arithmetic: rounding and order-independent sums.

Line measures are binary doubles.  A plain distributed ``sum`` of doubles
depends on how rows are split over tasks, so whole and fractional parts are
summed as decimals, which is exact to far below a double's resolution, and
converted back to double once.  Partial totals stay decimal so that they
can be summed again without loss.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

WHOLE = DecimalType(38, 0)
FRACTION = DecimalType(28, 18)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(col: Column | str, digits: int) -> Column:
    """Round a double to ``digits`` decimals, halves to even on the scaled double.

    This is ``rint(x * 10^digits) / 10^digits``: 35.25 * 0.58 rounds to 20.44
    and 36.75 * 0.58 to 21.32.
    """
    scale = float(10**digits)
    return F.rint(_col(col) * F.lit(scale)) / F.lit(scale)


def whole_partial(col: Column | str) -> Column:
    """Decimal sum of the whole parts of a double column."""
    c = _col(col)
    return F.sum((c - c % F.lit(1.0)).cast(WHOLE))


def fraction_partial(col: Column | str) -> Column:
    """Decimal sum of the fractional parts of a double column."""
    return F.sum((_col(col) % F.lit(1.0)).cast(FRACTION))


def exact_sum(col: Column | str) -> Column:
    """Sum of a double column that no order of rows changes; 0.0 when there are no values.

    A value or total of over 38 digits raises an overflow error.
    """
    return F.coalesce(whole_partial(col).cast("double") + fraction_partial(col).cast("double"), F.lit(0.0))


def finish_exact(whole: Column | str, fraction: Column | str) -> Column:
    """Combine partial sums of whole and fractional parts into a double total."""
    return F.coalesce(F.sum(_col(whole)).cast("double") + F.sum(_col(fraction)).cast("double"), F.lit(0.0))


def safe_pct(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator x 100, or 0 when the denominator is 0 or NULL."""
    return F.coalesce(F.try_divide(_col(numerator), _col(denominator)) * F.lit(100.0), F.lit(0.0))
