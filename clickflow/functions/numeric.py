"""Exact decimal arithmetic for rates, shares and averages.

Rates are reported as decimals rounded half-up (ties away from zero) to a
fixed number of places.  Floating point and Spark's decimal division (which
rounds the quotient at six places first) can both land on the wrong side of
a tie, so the rounding is done in integers:

    round_half_up(a / b, s) = sign(a) * ((2 * |a| * 10^s + b) div (2 * b)) / 10^s

for an integer numerator ``a`` and a positive integer denominator ``b``.
Decimal numerators are scaled to integers first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_half_up(num, den, scale: int = 2, num_scale: int = 0, factor: int = 1,
                  precision: int = 12) -> Column:
    """``round_half_up(factor * num / den, scale)`` as ``decimal(precision, scale)``.

    ``num`` is an integer, or a decimal with at most ``num_scale`` places;
    ``den`` is a non-negative integer.  NULL when either side is NULL or the
    denominator is 0.
    """
    num, den = _col(num), _col(den)
    big = "decimal(38,0)"
    a = (num.cast(f"decimal(38,{num_scale})") * F.lit(factor * 10 ** (scale + num_scale))).cast(big)
    b = (den.cast(big) * F.lit(10 ** num_scale)).cast(big)
    units = F.signum(a).cast("long") * F.call_function("div", F.abs(a) * 2 + b, b * 2)
    value = (units.cast(big) / F.lit(10 ** scale)).cast(f"decimal({precision},{scale})")
    return F.when(b > 0, value)


def percent(num, den, scale: int = 2) -> Column:
    """``100 * num / den`` rounded half-up; NULL on a zero denominator."""
    return ratio_half_up(num, den, scale=scale, factor=100)


def money_mean(total, count) -> Column:
    """A money total (two places) divided by a count, rounded half-up to cents."""
    return ratio_half_up(total, count, scale=2, num_scale=2)


def drop_percent(current, previous) -> Column:
    """``100 - 100 * current / previous`` rounded half-up; NULL when previous is 0."""
    current, previous = _col(current), _col(previous)
    return ratio_half_up(previous - current, previous, factor=100)


def round_money(value) -> Column:
    """Round a decimal to cents, half-up, as ``decimal(12,2)``."""
    return F.round(_col(value), 2).cast("decimal(12,2)")


def per_second(count, micros) -> Column:
    """``count / max(1, micros / 1e6)`` rounded half-up to 2 places.

    ``micros`` is an elapsed time in microseconds; fractions of a second
    count, and spans under one second are floored to one second.
    """
    count, micros = _col(count), _col(micros)
    span = F.greatest(micros, F.lit(1_000_000))
    return ratio_half_up(count, span, factor=1_000_000)


def half_up_sql(num: str, den: str, factor: int = 100, scale: int = 2, num_scale: int = 0) -> str:
    """The same rounding as DuckDB SQL text, for reference queries in tests."""
    k = factor * 10 ** (scale + num_scale)
    a = f"CAST(({num}) * {10 ** num_scale} AS HUGEINT) * {k // 10 ** num_scale}"
    b = f"CAST(({den}) AS HUGEINT) * {10 ** num_scale}"
    return (
        f"CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL ELSE "
        f"CAST(sign({a}) * ((2 * abs({a}) + {b}) // (2 * {b})) AS DECIMAL(38,0)) / {10 ** scale} END"
    )
