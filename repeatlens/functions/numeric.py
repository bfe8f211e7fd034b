"""Exact rounding of ratios, percentages and money averages.

Decimal division in Spark keeps only six fractional digits once precision runs
out, and rounding that quotient again can be off by one unit in the last place.
These helpers round ``n / d`` half away from zero in one step with integer
arithmetic on decimal(38,0), which is exact for any count or amount in cents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def _as_int(c: Column | int) -> Column:
    return (c if isinstance(c, Column) else F.lit(c)).cast(_INT)


def round_div(n: Column | int, d: Column | int, scale: int) -> Column:
    """``round(n / d, scale)`` half away from zero as decimal(38, scale); null if d is null or 0.

    ``n`` and ``d`` must be whole numbers (counts, cents).
    """
    n_, d_ = _as_int(n), _as_int(d)
    factor = 10**scale
    twice = F.abs(n_) * F.lit(2 * factor).cast(_INT) + F.abs(d_)
    q = F.call_function("div", twice, (F.abs(d_) * F.lit(2)).cast(_INT)).cast(_INT)
    signed = F.when(F.signum(n_) * F.signum(d_) < 0, -q).otherwise(q)
    value = (signed / F.lit(factor).cast(_INT)).cast(f"decimal(38,{scale})")
    return F.when(d_.isNotNull() & (d_ != 0), value)


def pct(n: Column | int, d: Column | int, scale: int = 2) -> Column:
    """Percentage ``100 × n / d`` rounded to ``scale`` decimals."""
    return round_div(_as_int(n) * F.lit(100).cast(_INT), d, scale)


def fraction(n: Column | int, d: Column | int, scale: int = 4) -> Column:
    """Fraction ``n / d`` rounded to ``scale`` decimals."""
    return round_div(n, d, scale)


def cents(amount: Column) -> Column:
    """A money amount with two decimals as whole cents."""
    return (amount * F.lit(100)).cast(_INT)


def money_avg(total: Column, count: Column | int, scale: int = 2) -> Column:
    """``round(total / count, scale)`` for a money total with two decimals."""
    return round_div(cents(total), _as_int(count) * F.lit(100).cast(_INT), scale)


def money_ratio(total_a: Column, count_a: Column, total_b: Column, count_b: Column, scale: int = 2) -> Column:
    """``round((total_a / count_a) / (total_b / count_b), scale)`` as one exact division."""
    return round_div(cents(total_a) * _as_int(count_b), _as_int(count_a) * cents(total_b), scale)
