"""Exact decimal arithmetic for reported figures.

Rounding doubles is engine dependent at ties. Reported magnitudes, risk
indexes and averages are therefore computed on decimals, taken from the
shortest decimal form of each double, and rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MAG_DECIMAL = "decimal(18,6)"


def exact_decimal(x: Column | str, dtype: str = MAG_DECIMAL) -> Column:
    """The shortest decimal form of a double as a decimal; NULL when it does not fit."""
    c = F.col(x) if isinstance(x, str) else x
    return c.try_cast(dtype)


def round_half_up(dec: Column, places: int) -> Column:
    """Round a decimal half away from zero and return a double."""
    return F.round(dec, places).cast("double")


def risk_index(mag: Column | str, sig: Column | str) -> Column:
    """Magnitude times significance divided by 1000, rounded to 4 places; NULL if either is NULL."""
    m = exact_decimal(mag)
    s = F.col(sig) if isinstance(sig, str) else sig
    return round_half_up(m * s.cast("decimal(10,0)") / F.lit(1000).cast("decimal(4,0)"), 4)


def rounded_average(dec_sum: Column, count: Column, places: int, scale: int = 6) -> Column:
    """Exact ``sum / count`` rounded half away from zero, in integer arithmetic.

    ``dec_sum`` is a decimal sum with at most ``scale`` places.
    """
    units = (F.abs(dec_sum) * F.lit(10 ** scale)).cast("decimal(38,0)")
    step = F.lit(10 ** (scale - places)).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    # Integral division: a decimal quotient would be rounded to a few places before any floor.
    q = F.call_function("div", units * 2 + n * step, n * step * 2)
    return (F.signum(dec_sum) * q.cast("double")) / F.lit(float(10 ** places))


def decimal_floor_step(x: Column | str, steps_per_unit: int) -> Column:
    """Floor of ``x * steps_per_unit`` on the shortest decimal form of ``x`` (e.g. 0.1 bins)."""
    c = F.col(x) if isinstance(x, str) else x
    return F.floor(c.try_cast("decimal(30,12)") * F.lit(steps_per_unit)).cast("bigint")
