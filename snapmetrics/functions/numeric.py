"""Exact half-up rounding of ratios and weighted scores.

Reports round ratios half up to two or four decimals. Rounding a double is not exact
(201/200 is stored just below 1.005), so ratios are rounded in integer arithmetic:
for ``n >= 0`` and ``d > 0`` the value in units of ``10**-places`` is
``(2 * 10**places * n + d) div (2 * d)``. The result is converted to double only for
output, so two engines that agree on integers agree on every bit of the output.

Weighted scores with decimal weights (0.5, 0.4, 0.3, 0.2) are likewise kept as
integers in halves or tenths; ranking and banding compare the integers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(numerator: Column, denominator: Column) -> Column:
    """Integer division of two integer columns (SQL ``div``); NULL when the divisor is NULL."""
    return F.call_function("div", numerator, denominator)


def ratio_units(numerator: Column, denominator: Column, places: int) -> Column:
    """``numerator / denominator`` rounded half up, as a long count of ``10**-places`` units.

    NULL when the denominator is 0 or NULL.
    """
    scale = 10**places
    d = F.nullif(denominator, F.lit(0))
    return int_div(numerator * F.lit(2 * scale) + d, d * F.lit(2))


def units_to_double(units: Column, places: int) -> Column:
    """Turn a count of ``10**-places`` units into a double."""
    return units.cast("double") / F.lit(float(10**places))


def round_ratio(numerator: Column, denominator: Column, places: int, default: float | None = 0.0) -> Column:
    """Half-up rounded ratio as a double; ``default`` when the denominator is 0."""
    value = units_to_double(ratio_units(numerator, denominator, places), places)
    return value if default is None else F.coalesce(value, F.lit(float(default)))


def weighted_units(terms: list[tuple[int, Column]]) -> Column:
    """Integer weighted sum ``sum(w * c)``; weights are integers in the caller's unit."""
    total = None
    for weight, column in terms:
        term = column * F.lit(weight)
        total = term if total is None else total + term
    return total.cast("long")
