"""Exact rounding of ratios and means.

Shares and means are rounded from their integer numerator and denominator,
so the result is the correctly rounded value of the true ratio rather than of
a binary double that only approximates it.  For n >= 0 and d > 0, ``n / d``
rounded half up to k places is ``floor((2 * n * 10^k + d) / (2 * d)) / 10^k``.
Operands are widened to decimal(38, 0) so products cannot overflow, and the
floor is taken with an exact remainder rather than a rounded quotient.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staffscope.functions.text import _col

WIDE = "decimal(38,0)"


def _wide(c: Column | str) -> Column:
    return _col(c).cast(WIDE)


def _floor_div(a: Column, b: Column) -> Column:
    """Exact ``floor(a / b)`` for non-negative decimal(38, 0) operands, b > 0."""
    return ((a - F.pmod(a, b)) / b).cast(WIDE)


def rounded_ratio(num: Column | str, den: Column | str, places: int, scale: int = 1) -> Column:
    """``num * scale / den`` rounded half away from zero to ``places`` decimals, as a decimal.

    NULL when ``den`` is 0 or NULL; ``num`` may be negative, ``den`` must not be.
    """
    n = _wide(num) * F.lit(scale * 10**places).cast(WIDE)
    d = _wide(den)
    q = _floor_div((F.abs(n) * 2 + d).cast(WIDE), (d * 2).cast(WIDE))
    signed = F.when(n < 0, -q).otherwise(q)
    return F.when(d > 0, signed / F.lit(10**places).cast(WIDE))


def pct_half_up(num: Column | str, den: Column | str, places: int) -> Column:
    """Percentage ``num * 100 / den`` rounded half up to ``places`` decimals, as a double."""
    return rounded_ratio(num, den, places, scale=100).cast("double")


def pct_decimal(num: Column | str, den: Column | str, places: int = 2, precision: int = 5) -> Column:
    """Percentage rounded half up, as decimal(precision, places)."""
    return rounded_ratio(num, den, places, scale=100).try_cast(f"decimal({precision},{places})")


def mean_half_up(total: Column | str, count: Column | str, places: int) -> Column:
    """Mean ``total / count`` rounded half away from zero, as a double; NULL when count is 0."""
    return rounded_ratio(total, count, places).cast("double")


def mean_decimal(total: Column | str, count: Column | str, places: int = 2, precision: int = 5) -> Column:
    """Mean ``total / count`` rounded half away from zero, as decimal; NULL when count is 0."""
    return rounded_ratio(total, count, places).try_cast(f"decimal({precision},{places})")


def mean_difference_decimal(
    sum_a: Column | str, n_a: Column | str, sum_b: Column | str, n_b: Column | str, places: int = 2
) -> Column:
    """``sum_a / n_a - sum_b / n_b`` rounded half away from zero, as decimal(5, places).

    Computed exactly as one fraction ``(sum_a * n_b - sum_b * n_a) / (n_a * n_b)``.
    """
    num = _wide(sum_a) * _wide(n_b) - _wide(sum_b) * _wide(n_a)
    den = _wide(n_a) * _wide(n_b)
    return rounded_ratio(num, den, places).try_cast(f"decimal(5,{places})")


def div_or_null(a: Column, b: Column) -> Column:
    """``a / b`` as a double, NULL when ``b`` is 0 or NULL (never raises)."""
    return F.try_divide(a.cast("double"), b.cast("double"))
