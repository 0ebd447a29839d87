"""Numeric Column helpers: exact sums, finite values, clamps and logs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sums of doubles depend on the order rows are added in, which depends on
# partitioning. Totals that are compared (cutoffs, ranks) are summed as
# decimals with 10 fractional digits instead, which is exact and therefore
# identical however the work is split.
EXACT_SUM_TYPE = "decimal(38,10)"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def exact_sum(c: Column | str) -> Column:
    """Order-independent sum of a double column (NULL when all are NULL)."""
    return F.sum(_col(c).cast(EXACT_SUM_TYPE)).cast("double")


def finite_or(c: Column | str, value: float = 0.0) -> Column:
    """The value when finite; ``value`` for NULL, NaN and +/- infinity."""
    x = _col(c)
    bad = x.isNull() | F.isnan(x) | (x == F.lit(float("inf"))) | (x == F.lit(float("-inf")))
    return F.when(bad, F.lit(float(value))).otherwise(x)


def clamp_lower(c: Column | str, floor: float = 0.0) -> Column:
    """Values below ``floor`` become ``floor``; NULL stays NULL."""
    x = _col(c)
    return F.when(x < F.lit(float(floor)), F.lit(float(floor))).otherwise(x)


def log1p_of(c: Column | str, clamp: bool = True) -> Column:
    """ln(1 + x), after clamping x at 0 when ``clamp``; non-finite results
    become 0."""
    x = _col(c)
    if clamp:
        x = clamp_lower(x, 0.0)
    return finite_or(F.log1p(x), 0.0)
