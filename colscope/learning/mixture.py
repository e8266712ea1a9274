"""Two-component mixture models for continuous columns, whose modes cannot be found from value counts."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, floor, log, var_pop

from colscope.functions.columns import ColumnKind, as_finite, resolve_fields
from colscope.sources.tables import create_small_df

# Without this lower bound, a component could collapse onto one repeated value and have unbounded likelihood.
MIN_STDDEV = 0.1
# Much narrower than any component. Logarithms of doubles lie within +/-746, which bounds the number of bins.
BIN_WIDTH = MIN_STDDEV / 40
MIN_DISTINCT = 10

# Each initialization either splits the data at one of these quantiles or places a narrow component there.
INITIAL_WEIGHTS = (0.001, 0.02, 0.1, 0.25, 0.5, 0.75, 0.9, 0.98, 0.999)
# Every initialization gets a short trial run. The best few continue until an iteration improves the mean
# log-likelihood by less than the tolerance, SETTLED.
TRIAL_STEPS, FINALISTS, SETTLED = 100, 3, 1e-12
# Raise an error if a fit has not converged after this many iterations.
MOST_STEPS = 1_000_000

SCHEMA = "component int, value_count bigint, weight double, log_mean double, log_stddev double"


def fit_lognormal_mixture(df: DataFrame, column: str) -> DataFrame:
    """Fit a two-component Gaussian mixture to the logarithms of a column's finite, positive values.

    One pass reduces the column to a fine-grained histogram with each bin's count, mean and variance. Expectation
    maximization (EM) then runs on it from multiple initializations, at a cost independent of the row count. Returns
    one row per ``component`` by ascending ``log_mean``, or no rows if there are fewer than ten distinct values.
    """
    (field,) = resolve_fields(df, [column], ColumnKind.NUMERIC)
    values_df = df.select(as_finite(field).alias("value")).where(col("value") > 0)
    log_value = log("value")
    bins_df = values_df.groupBy(floor(log_value / BIN_WIDTH)).agg(
        count("value"), avg(log_value), var_pop(log_value)
    )
    histogram = np.array(sorted(bins_df.collect()), dtype=float)
    if len(histogram) < MIN_DISTINCT and values_df.distinct().count() < MIN_DISTINCT:
        return create_small_df(df.sparkSession, [], SCHEMA)

    _, counts, means, variances = histogram.T
    components = sorted(
        _fit_best_mixture(counts / counts.sum(), means, variances).T.tolist(),
        key=lambda component: component[1],
    )
    rows = [
        (component_no, int(counts.sum()), *component)
        for component_no, component in enumerate(components, 1)
    ]
    return create_small_df(df.sparkSession, rows, SCHEMA)


def _fit_best_mixture(
    bin_weights: np.ndarray, bin_means: np.ndarray, bin_variances: np.ndarray
) -> np.ndarray:
    """Return the highest-likelihood fit: rows of weight, mean and standard deviation, with one column per component."""

    def run_em(params: np.ndarray, is_trial: bool) -> tuple[float, np.ndarray]:
        log_likelihood = -np.inf
        for _ in range(TRIAL_STEPS if is_trial else MOST_STEPS):
            weight, mean, stddev = params[:, :, None]
            log_density = np.log(weight / stddev) - (
                (bin_means - mean) ** 2 + bin_variances
            ) / (2 * stddev**2)
            log_mixture = np.logaddexp(*log_density)
            responsibilities = (
                bin_weights * np.exp(log_density - log_mixture) + np.finfo(float).tiny
            )
            weight = responsibilities.sum(axis=1)
            mean = responsibilities @ bin_means / weight
            variance = (
                responsibilities * ((bin_means - mean[:, None]) ** 2 + bin_variances)
            ).sum(axis=1) / weight
            params = np.array([weight, mean, np.maximum(np.sqrt(variance), MIN_STDDEV)])
            log_likelihood, prev_log_likelihood = (
                bin_weights @ log_mixture,
                log_likelihood,
            )
            if log_likelihood - prev_log_likelihood < SETTLED:
                return log_likelihood, params
        if not is_trial:
            raise RuntimeError(f"the mixture did not settle in {MOST_STEPS} steps")
        return log_likelihood, params

    overall_mean = bin_weights @ bin_means
    overall_stddev = max(
        np.sqrt(bin_weights @ ((bin_means - overall_mean) ** 2 + bin_variances)),
        MIN_STDDEV,
    )
    initial_params = []
    for quantile in INITIAL_WEIGHTS:
        lower, split_point, upper = np.interp(
            [quantile / 2, quantile, (1 + quantile) / 2],
            np.cumsum(bin_weights),
            bin_means,
        )
        initial_params.append(
            [
                [quantile, 1 - quantile],
                [lower, upper],
                [overall_stddev / 2, overall_stddev / 2],
            ]
        )
        initial_params.append(
            [[0.1, 0.9], [split_point, overall_mean], [MIN_STDDEV, overall_stddev]]
        )
    trials = sorted(
        (run_em(np.array(params), is_trial=True) for params in initial_params),
        key=lambda trial: -trial[0],
    )
    return max(
        (run_em(params, is_trial=False) for _, params in trials[:FINALISTS]),
        key=lambda result: result[0],
    )[1]
