"""Floating-point helpers: NaN handling, rounding, interpolation and Tukey fences."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bround,
    coalesce,
    col,
    expr,
    lit,
    nanvl,
    rint,
    try_divide,
    when,
)

# Distance from the quartiles to the Tukey fences, in interquartile ranges.
IQR_MULTIPLIER = 1.5
# Values within this distance of a fence are not flagged, so floating-point error cannot create outliers.
FENCE_TOLERANCE = 1e-6


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Spark orders NaN above every number, so it must be removed before comparisons."""
    return nanvl(value, lit(None))


def is_finite(value: Column) -> Column:
    """Check whether a value is neither NaN nor infinite. Returns null for null input."""
    return F.abs(value) < math.inf


def finite(value: Column) -> Column:
    """Return the value if it is finite, otherwise null."""
    return when(is_finite(value), value)


def is_whole(value: Column) -> Column:
    """Check whether a value is finite and has no fractional part. Returns null for null input."""
    return (value == rint(value)) & is_finite(value)


def array_sum(values: Column) -> Column:
    """Sum an array of doubles."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def percentage(part: Column, total: Column) -> Column:
    """Return ``100 * part / total``, or 0 if ``total`` is zero or either input is null."""
    return coalesce(try_divide(100.0 * part, total), lit(0.0))


def rounded_percentage(part: Column, total: Column) -> Column:
    """Return ``percentage`` to two decimals, using half-even rounding."""
    return bround(percentage(part, total), 2)


def round_float_noise(statistic: Column) -> Column:
    """Round away floating-point error, so that summation order cannot affect tie-breaking."""
    return bround(statistic, 11)


def round_statistic(statistic: Column) -> Column:
    """Round a statistic to four decimals, using half-even rounding."""
    return bround(round_float_noise(statistic), 4)


def round_columns(*names: str) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that applies ``round_statistic`` to the named columns."""
    return {name: round_statistic(col(name)) for name in names}


def interpolate(low: str, high: str, fraction: str) -> Column:
    """Linearly interpolate between the columns ``low`` and ``high`` at ``fraction``.

    Interpolating from the nearer endpoint keeps the result within bounds and monotonic in ``fraction``.
    """
    delta = f"({high} - {low})"
    high_weight = f"({fraction})"
    low_weight = f"(1 - {fraction})"
    return expr(f"""CASE WHEN {low} = {high} THEN {low}
            WHEN {delta} = double('Infinity') THEN nanvl({low} * {low_weight} + {high} * {high_weight}, NULL)
            WHEN {high_weight} < 0.5D THEN {low} + {delta} * {high_weight}
            ELSE {high} - {delta} * {low_weight} END""")


def fence_columns() -> dict[str, Column]:
    """Derive ``iqr``, ``low_fence`` and ``high_fence`` from the columns ``q1`` and ``q3``."""
    margin = f"{IQR_MULTIPLIER}D * (q3 - q1)"
    stats = {
        "iqr": "q3 - q1",
        "low_fence": f"q1 - {margin}",
        "high_fence": f"q3 + {margin}",
    }
    return {name: nan_to_null(expr(sql)) for name, sql in stats.items()}


def outlier_side(
    value: Column,
    low_fence: Column | None = None,
    high_fence: Column | None = None,
    tolerance: float = FENCE_TOLERANCE,
) -> Column:
    """Return ``low`` or ``high`` for a value outside the fences, otherwise null. The value must not be NaN.

    The fences default to the columns ``low_fence`` and ``high_fence``.
    """
    low_fence = col("low_fence") if low_fence is None else low_fence
    high_fence = col("high_fence") if high_fence is None else high_fence
    return when(value < low_fence - tolerance, "low").when(
        value > high_fence + tolerance, "high"
    )
