"""Exact decimal arithmetic for prices and sizes.

Prices and sizes are ``decimal(20,8)``. Sums of products, means and ratios are
carried as integers of 1e-8 units in ``decimal(38,0)`` so that they are exact
for any value the table type can hold, and are rounded half away from zero
only once, at the end.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.columns import computed

PRICE_TYPE = "decimal(20,8)"
_UNIT = Decimal(100000000)
_UNIT_INV = Decimal("0.00000001")


def to_price(text: Column) -> Column:
    """Text to ``decimal(20,8)``; null when empty, not a finite number or out of range."""
    return text.try_cast(PRICE_TYPE)


def to_units(value: Column, precision: int = 20) -> Column:
    """A scale-8 decimal as an exact integer count of 1e-8 units."""
    return (value * F.lit(_UNIT)).cast(f"decimal({precision},0)")


def from_units(units: Column, precision: int = 20) -> Column:
    """An integer count of 1e-8 units back to ``decimal(precision,8)`` (exact)."""
    return (units.cast("decimal(28,0)") * F.lit(_UNIT_INV)).cast(f"decimal({precision},8)")


def round_half_up(value: Column, places: int, precision: int = 20) -> Column:
    """Round a decimal half away from zero to ``places`` and type it as ``decimal(precision,places)``."""
    return F.round(value, places).cast(f"decimal({precision},{places})")


def rounded_ratio_units(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator rounded half away from zero to an integer; null on a zero divisor."""
    return F.round(F.try_divide(numerator, denominator), 0).cast("decimal(38,0)")


def exact_decimal(value: float | int | str) -> Column:
    """A literal decimal with the exact digits of ``value``'s shortest text form."""
    return F.lit(Decimal(repr(value) if isinstance(value, float) else str(value)))


HIGH = Decimal(10) ** 10


def split_units(price: Column) -> tuple[Column, Column]:
    """A price in 1e-8 units as (high, low), with high * 1e10 + low; products of the parts can't overflow."""
    high = F.floor(price * F.lit(Decimal("0.01"))).cast("decimal(13,0)")
    return high, (to_units(price) - high * F.lit(HIGH)).cast("decimal(11,0)")


def _times(*factors: Column) -> Column:
    product = factors[0].cast("decimal(38,0)")
    for factor in factors[1:]:
        product = F.try_multiply(product, factor.cast("decimal(38,0)")).cast("decimal(38,0)")
    return product


def _plus(*terms: Column) -> Column:
    total = terms[0].cast("decimal(38,0)")
    for term in terms[1:]:
        total = F.try_add(total, term.cast("decimal(38,0)")).cast("decimal(38,0)")
    return total


def with_squared_deviation(sums: DataFrame) -> DataFrame:
    """Sums over split prices with ``_exact`` and ``_rough``: n^2 times the population variance in 1e-16 units.

    ``sums`` has the number of prices ``n_p`` and the sums of their parts and of the parts' products, ``sum_h, sum_l,
    sum_hh, sum_hl, sum_ll``. The squares are taken about a whole number near the mean, so they stay small however many
    rows a window has. The exact value is null beyond 38 digits, which only deviations of millions reach; the double holds
    there too. Each step is computed once, as the whole is too long for one piece of generated code.
    """
    n, high, low = F.col("n_p").cast("decimal(20,0)"), F.col("sum_h"), F.col("sum_l")
    minus = F.lit(Decimal(-1))
    two = F.lit(Decimal(-2))
    top, rest = F.col("_top"), F.col("_rest")
    mean = F.floor(_plus(_times(high, F.lit(HIGH)), low).cast("double") / n.cast("double")).cast("decimal(38,0)")
    found = computed(sums, {"_mean": mean})
    found = computed(found, {"_top": F.floor(F.col("_mean").cast("double") / F.lit(1e10)).cast("decimal(38,0)")})
    found = computed(found, {"_rest": _plus(F.col("_mean"), _times(top, F.lit(-HIGH)))})
    found = computed(found, {
        "_a": _plus(F.col("sum_hh"), _times(two, top, high), _times(n, top, top)),
        "_b": _plus(F.col("sum_hl"), _times(minus, top, low), _times(minus, rest, high), _times(n, top, rest)),
        "_c": _plus(F.col("sum_ll"), _times(two, rest, low), _times(n, rest, rest)),
        "_shift": _plus(_times(_plus(high, _times(minus, n, top)), F.lit(HIGH)), low, _times(minus, n, rest))})
    a, b, c, shift = map(F.col, ("_a", "_b", "_c", "_shift"))
    squares = a.cast("double") * F.lit(1e20) + b.cast("double") * F.lit(2e10) + c.cast("double")
    found = computed(found, {
        "_exact": _plus(_times(n, _plus(_times(a, F.lit(HIGH), F.lit(HIGH)), _times(F.lit(2 * HIGH), b), c)),
                        _times(minus, shift, shift)),
        "_rough": n.cast("double") * squares - shift.cast("double") * shift.cast("double")})
    return found.withColumn("_rough", F.coalesce(F.col("_exact").cast("double"), "_rough")).drop(
        "_mean", "_top", "_rest", "_a", "_b", "_c", "_shift")


def deviation_exceeds(exact: Column, rough: Column, n: Column, threshold: float) -> Column:
    """Whether the population deviation is above ``threshold``: exactly, where the exact value exists."""
    bound = (Decimal(repr(float(threshold))) ** 2 * Decimal(10) ** 16).to_integral_value(rounding="ROUND_FLOOR")
    return F.coalesce(exact > _times(F.lit(bound), n, n),
                      rough > F.lit(float(bound)) * n.cast("double") * n.cast("double"))
