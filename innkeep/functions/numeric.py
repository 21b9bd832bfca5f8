"""Exact decimal arithmetic for means, percentages and ratios.

Reports show rounded means and shares. Rounding a floating-point quotient can go the wrong way
(100 × 23 / 160 = 14.375 is 14.37499… as a double), and rounding an already rounded decimal
rounds twice. These helpers round the exact fraction once, half away from zero, using
integer arithmetic on DECIMAL(38, 0), which stays inside Spark's code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_fraction(num: Column | str, den: Column | str, places: int) -> Column:
    """num / den rounded half away from zero to ``places`` decimals, as a double.

    NULL when ``den`` is 0 or NULL. Both operands are integers (sums and counts).
    """
    n = _col(num).cast(_WIDE)
    d = _col(den).cast(_WIDE)
    scale = 10**places
    # |n| / |d| * scale rounded half up equals floor((2 * scale * |n| + |d|) / (2 * |d|)).
    # Subtracting the exact decimal remainder first makes the division exact.
    top = (F.abs(n) * F.lit(2 * scale).cast(_WIDE) + F.abs(d)).cast(_WIDE)
    bottom = (F.abs(d) * F.lit(2).cast(_WIDE)).cast(_WIDE)
    quotient = ((top - top % bottom) / bottom).cast(_WIDE)
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    value = (sign * quotient).cast("double") / F.lit(float(scale))
    return F.when(d != 0, value)


def mean(sum_col: Column | str, count_col: Column | str) -> Column:
    """Unrounded mean sum / count as a double; NULL when count is 0."""
    s = _col(sum_col)
    c = _col(count_col)
    return F.when(c != 0, s.cast("double") / c.cast("double"))


def greater_fraction(a_num: Column, a_den: Column, b_num: Column, b_den: Column) -> Column:
    """a_num / a_den > b_num / b_den, compared exactly by cross-multiplying (positive dens)."""
    return (a_num.cast(_WIDE) * b_den.cast(_WIDE)) > (b_num.cast(_WIDE) * a_den.cast(_WIDE))
