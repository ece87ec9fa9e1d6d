"""Money and ratio helpers with explicit, engine-independent rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def money(c: Column) -> Column:
    """Cast a (possibly widened) decimal sum back to the ledger's money type."""
    return c.cast(MONEY)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two exact money sums in floating point; null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def round_half_even(c: Column, places: int) -> Column:
    """Round a double half to even at ``places`` decimals.

    The value is first scaled and rounded to 6 decimals so that floating-point
    noise (34.449999999 for 34.45) cannot decide the tie; the tie itself goes
    to the even digit, as banker's rounding does.
    """
    scale = 10.0**places
    return F.bround(F.round(c.cast("double") * F.lit(scale), 6), 0) / F.lit(scale)


def interpolate(x: Column, points) -> Column:
    """Piecewise-linear score through ``points`` ((x0, y0), (x1, y1), ...).

    Each segment maps [x_i, x_(i+1)] onto [y_i, y_(i+1)]; a value exactly on
    a breakpoint belongs to the lower segment. Beyond the last point the score
    stays at the last y; below the first it stays at the first y.
    """
    expr = None
    for (x0, y0), (x1, y1) in zip(points, points[1:]):
        fraction = F.least(F.greatest((x - F.lit(x0)) / F.lit(x1 - x0), F.lit(0.0)), F.lit(1.0))
        segment = F.lit(y0) + fraction * F.lit(y1 - y0)
        expr = F.when(x <= F.lit(x1), segment) if expr is None else expr.when(x <= F.lit(x1), segment)
    last_x0, last_y0 = points[-2]
    last_x1, last_y1 = points[-1]
    fraction = F.least(F.greatest((x - F.lit(last_x0)) / F.lit(last_x1 - last_x0), F.lit(0.0)), F.lit(1.0))
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(
        expr.otherwise(F.lit(last_y0) + fraction * F.lit(last_y1 - last_y0))
    )
