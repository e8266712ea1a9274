"""Mean, variance, skewness and kurtosis, computed from mergeable summaries.

A summary consists of the columns ``value_count``, ``min_value``, ``max_value``, ``mean`` and ``m2`` to ``m4``,
the sums of the second to fourth powers of the deviations from the mean. Arguments are SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from colscope.functions.numbers import nan_to_null, round_float_noise


def bounded_mean(value: str) -> Column:
    """Compute the mean, clamped between the minimum and maximum so that it is exact for constant data."""
    return expr(f"greatest(min({value}), least(avg({value}), max({value})))")


def _count_min_max_aggs(count: str, value: str) -> list[Column]:
    stats = {
        "value_count": count,
        "min_value": f"min({value})",
        "max_value": f"max({value})",
    }
    return [expr(f"{sql} AS {name}") for name, sql in stats.items()]


def summary_aggs(value: str) -> list[Column]:
    """Return aggregate expressions that summarize finite values in one pass, for batch or streaming queries."""
    moments = {
        "m2": f"var_pop({value})",
        "m3": f"skewness({value}) * pow(var_pop({value}), 1.5D)",
        "m4": f"(kurtosis({value}) + 3) * pow(var_pop({value}), 2D)",
    }
    # Merging partial means introduces floating-point error into the variance of constant data.
    is_non_constant = f"min({value}) < max({value})"
    return [
        *_count_min_max_aggs(f"count({value})", value),
        bounded_mean(value).alias("mean"),
        *(
            expr(f"if({is_non_constant}, count({value}) * {moment}, 0D) AS {name}")
            for name, moment in moments.items()
        ),
    ]


def weighted_summary_aggs(value: str, weight: str, center: str) -> list[Column]:
    """Return aggregate expressions that summarize values, each representing ``weight`` observations.

    ``center`` must be constant within a group and close to its mean, e.g. the median. Values are
    centered on it before taking powers, so a large offset does not cause precision loss.
    """
    count = f"sum(if({value} IS NULL, 0L, {weight}))"
    s1, s2, s3, s4 = (
        f"sum({weight}{f' * ({value} - {center})' * power})" for power in (1, 2, 3, 4)
    )
    shift = f"try_divide({s1}, {count})"
    stats = {
        "mean": f"max({center}) + {shift}",
        "m2": f"{s2} - {shift} * {s1}",
        "m3": f"{s3} - {shift} * (3D * {s2} - 2D * {shift} * {s1})",
        "m4": f"{s4} - {shift} * (4D * {s3} - {shift} * (6D * {s2} - 3D * {shift} * {s1}))",
    }
    return [
        *_count_min_max_aggs(count, value),
        *(nan_to_null(expr(sql)).alias(name) for name, sql in stats.items()),
    ]


def cumulative_summaries(summaries: str) -> Column:
    """Merge an array of summary structs into the cumulative summary at each position (Pébay, 2008)."""
    count = "(a.value_count + b.value_count)"
    delta = "(b.mean - a.mean)"
    p = f"(a.value_count / {count})"
    q = f"(b.value_count / {count})"
    cross_weight = f"{count} * {p} * {q}"
    merged_summary = f"""named_struct(
        'value_count', {count},
        'min_value', least(a.min_value, b.min_value),
        'max_value', greatest(a.max_value, b.max_value),
        'mean', a.mean + {q} * {delta},
        'm2', a.m2 + b.m2 + {cross_weight} * pow({delta}, 2),
        'm3', a.m3 + b.m3 + {cross_weight} * pow({delta}, 3) * ({p} - {q}) + 3 * {delta} * ({p} * b.m2 - {q} * a.m2),
        'm4', a.m4 + b.m4 + {cross_weight} * pow({delta}, 4) * (1 - 3 * {p} * {q})
            + 6 * pow({delta}, 2) * ({p} * {p} * b.m2 + {q} * {q} * a.m2) + 4 * {delta} * ({p} * b.m3 - {q} * a.m3)
    )"""
    merge_lambda = f"a -> CASE WHEN a.value_count = 0 THEN b WHEN b.value_count = 0 THEN a ELSE {merged_summary} END"
    accumulate_lambda = f"(so_far, b) -> concat(so_far, transform(slice(so_far, -1, 1), {merge_lambda}))"
    return expr(
        f"aggregate(slice({summaries}, 2, size({summaries})), slice({summaries}, 1, 1), {accumulate_lambda})"
    )


def shape_columns() -> dict[str, Column]:
    """Derive ``value_range``, ``variance``, ``stddev``, ``skewness`` and ``kurtosis`` from a summary.

    Variance divides by n - 1. Skewness and excess kurtosis are the bias-corrected G1 and G2 of Joanes and
    Gill (1998); they are uncorrected for fewer than 3 and 4 values respectively, and null for constant data.
    """
    n = "double(value_count)"
    variance = f"if({n} > 1, try_divide(m2, {n} - 1), NULL)"
    g1 = f"try_divide(sqrt({n}) * m3, pow(m2, 1.5D))"
    g2 = f"(try_divide({n} * m4, m2 * m2) - 3)"
    skewness = f"if({n} > 2, {g1} * try_divide(sqrt({n} * ({n} - 1)), {n} - 2), {g1})"
    kurtosis = f"if({n} > 3, (({n} + 1) * {g2} + 6) * try_divide({n} - 1, ({n} - 2) * ({n} - 3)), {g2})"
    return {
        "value_range": nan_to_null(expr("max_value - min_value")),
        "variance": expr(variance),
        "stddev": expr(f"sqrt({variance})"),
        "skewness": round_float_noise(nan_to_null(expr(skewness))),
        "kurtosis": round_float_noise(nan_to_null(expr(kurtosis))),
    }
