"""Test the error bounds of sketch- and sample-based estimates against exact counts."""

import math
from collections import Counter

import numpy as np
import pytest

from colscope.operators.sampling import stratified_sample
from colscope.operators.shape import POWER_RANGE
from colscope.operators.sketches import approx_profile, frequent_values
from colscope.queries import estimates, learned, numbers
from colscope.sources.store import read_output
from tests.helpers import (
    assert_has,
    assert_near_quantile,
    df_from_columns,
    collect_by_key,
    collect_dicts,
    run_duckdb_sql,
)


@pytest.fixture
def data_dir(data_root):
    return data_root / "sf0.01"


def test_approx_profile_is_within_error_bounds(spark, data_dir):
    profiles = collect_by_key(
        estimates.approx_profile(spark, str(data_dir)), "column_name"
    )
    rows = run_duckdb_sql("FROM purchases", data_dir)
    assert set(profiles) == set(rows[0])
    for name, profile in profiles.items():
        non_missing = [
            row[name]
            for row in rows
            if row[name] is not None and row[name] == row[name]
        ]
        assert_has(
            profile, row_count=len(rows), missing_count=len(rows) - len(non_missing)
        )
        assert profile["distinct_estimate"] == pytest.approx(
            len(set(non_missing)), rel=0.03
        )
        if profile["mean"] is not None:
            values = list(map(float, non_missing))
            assert_has(
                profile,
                min_value=min(values),
                max_value=max(values),
                mean=sum(values) / len(values),
            )
            assert_near_quantile(
                values,
                {0.25: profile["q1"], 0.5: profile["median"], 0.75: profile["q3"]},
            )


def test_approx_profile_handles_edge_case_columns(spark):
    columns = {
        "x double": [0.0, -0.0, math.inf, math.nan],
        "word string": ["", " "],
        "nothing int": [],
    }
    profiles = collect_by_key(
        approx_profile(df_from_columns(spark, columns)), "column_name"
    )
    assert_has(
        profiles["x"], missing_count=1, distinct_estimate=2, max_value=0, median=0
    )
    assert_has(profiles["word"], distinct_estimate=2, median=None)
    assert_has(profiles["nothing"], distinct_estimate=0, median=None)


def test_outliers_are_counted_exactly_against_estimated_fences(spark, data_dir):
    summaries = collect_by_key(
        estimates.approx_outlier_summary(spark, str(data_dir)), "store_id"
    )
    stores = run_duckdb_sql(
        "SELECT store_id, list(precio) AS xs FROM purchases WHERE isfinite(precio) GROUP BY ALL",
        data_dir,
    )
    assert len(summaries) == len(stores)
    for store in stores:
        row, prices = summaries[store["store_id"]], store["xs"]
        outlier_count = sum(
            not row["low_fence"] <= price <= row["high_fence"] for price in prices
        )
        assert_has(row, value_count=len(prices), outlier_count=outlier_count)
        assert_near_quantile(prices, {0.25: row["q1"], 0.75: row["q3"]})


def test_finds_frequent_values_in_high_cardinality_column(spark):
    code_expr = "CASE WHEN id < 500 THEN -1 WHEN id >= 99500 THEN -2 WHEN id % 345 = 0 THEN -3 ELSE id END"
    df = spark.range(0, 100_000, 1, 4).selectExpr(
        f"{code_expr} AS code", "if(id < 10, '', NULL) AS note"
    )
    actual = collect_by_key(frequent_values(df), "column_name", "value")
    assert set(actual) == {("code", "-1"), ("code", "-2"), ("note", "")}
    assert actual["code", "-1"]["freq_estimate"] == pytest.approx(500, abs=100)
    assert_has(actual["note", ""], present_count=10, freq_estimate=10)


def test_distinct_counts_roll_up_from_stored_sketches(spark, data_dir, output_dir):
    rollup = collect_by_key(
        estimates.approx_distinct_rollup(spark, str(data_dir), output_dir),
        "level",
        "store_id",
        "month",
    )
    exact = run_duckdb_sql(
        """SELECT ['store_month', 'store', 'month', 'all'][grouping(store_id, month) + 1] AS level, store_id, month,
            count(*) AS row_count, count(DISTINCT buyer_id) AS buyers
        FROM (SELECT *, date_trunc('month', received_at)::DATE AS month FROM purchases WHERE buyer_id IS NOT NULL)
        GROUP BY CUBE (store_id, month)""",
        data_dir,
    )
    assert len(rollup) == len(exact)
    for row in exact:
        estimate = rollup[row["level"], row["store_id"], row["month"]]
        assert estimate["row_count"] == row["row_count"]
        assert estimate["distinct_estimate"] == pytest.approx(
            row["buyers"], rel=0.03, abs=1
        )
    assert read_output(spark, output_dir, "buyers").count() == sum(
        row["level"] == "store_month" for row in exact
    )


def test_stratified_sample_is_deterministic_uniform_and_weighted(spark):
    input_df = spark.range(3005).selectExpr("id", "if(id < 3000, 1, NULL) AS grp")
    with_duplicates_df = input_df.unionAll(input_df.where("id < 1000")).repartition(5)

    def draw_sample(df, seed):
        return collect_by_key(stratified_sample(df, "id", ["grp"], 600, seed), "id")

    sample = draw_sample(input_df, seed=1)
    assert (
        sample
        == draw_sample(with_duplicates_df, seed=1)
        != draw_sample(input_df, seed=2)
    )
    assert Counter(row["sampling_weight"] for row in sample.values()) == {
        5.0: 600,
        1.0: 5,
    }
    assert all(
        abs(count - 200) < 40
        for count in Counter(key // 1000 for key in sample if key < 3000).values()
    )


def test_undersized_candidate_set_does_not_change_sample(spark, monkeypatch):
    df = spark.range(500).selectExpr("id", "id % 3 AS grp")
    sample = collect_by_key(stratified_sample(df, "id", ["grp"], 20, seed=1), "id")
    monkeypatch.setattr("colscope.operators.sampling.SPARE_KEYS", -30)
    assert (
        collect_by_key(stratified_sample(df, "id", ["grp"], 20, seed=1), "id") == sample
    )


def test_sampled_profile_approximates_population_statistics(
    spark, data_dir, output_dir
):
    profiles = collect_by_key(
        estimates.sampled_profile(spark, str(data_dir), output_dir, seed=3), "store_id"
    )
    stores = run_duckdb_sql(
        """SELECT store_id, count(*) AS size, list(precio) FILTER (isfinite(precio)) AS prices,
            100 - 100 * count(*) FILTER (NOT isnan(precio)) / size AS missing_pct, list_median(prices) AS median
        FROM (SELECT DISTINCT * FROM purchases) GROUP BY store_id""",
        data_dir,
    )
    assert len(profiles) == len(stores) and any(
        store["size"] > 1000 for store in stores
    )
    for store in stores:
        row = profiles[store["store_id"]]
        assert_has(
            row, population_count=store["size"], sample_count=min(store["size"], 1000)
        )
        if store["size"] <= 1000:
            assert_has(row, missing_pct=store["missing_pct"], median=store["median"])
        else:
            assert_near_quantile(store["prices"], {0.5: row["median"]}, slack=0.06)
    weights = [
        row["sampling_weight"]
        for row in collect_dicts(read_output(spark, output_dir, "sample"))
    ]
    assert sum(weights) == pytest.approx(sum(store["size"] for store in stores))


def test_purchase_frequent_values_are_within_error_bounds(spark, data_dir):
    actual = collect_by_key(
        estimates.approx_frequent_values(spark, str(data_dir)), "column_name", "value"
    )
    for name in ("store_id", "buyer_id", "categoria", "comentario"):
        rows = run_duckdb_sql(
            f"SELECT {name} FROM purchases WHERE {name} IS NOT NULL", data_dir
        )
        counts = Counter(str(row[name]) for row in rows)
        non_null_count = counts.total()
        for value, count in counts.items():
            if row := actual.pop((name, value), None):
                assert (
                    count >= 0.003 * non_null_count
                    and row["present_count"] == non_null_count
                )
                assert abs(row["freq_estimate"] - count) <= 0.002 * non_null_count
            else:
                assert count < 0.005 * non_null_count
    assert not actual


def positive_answers(data_dir, column_name: str) -> np.ndarray:
    rows = run_duckdb_sql(
        f"SELECT {column_name}::DOUBLE AS x FROM survey_responses WHERE isfinite(x) AND x > 0",
        data_dir,
    )
    return np.array([row["x"] for row in rows])


def test_power_transform_minimises_skewness_of_survey_columns(spark, data_dir):
    rows = collect_dicts(numbers.symmetrizing_power(spark, str(data_dir)))
    assert len(rows) == 5
    for row in rows:
        values = positive_answers(data_dir, row["column_name"])
        powers = np.array([row["power"], *np.linspace(*POWER_RANGE, 200)])
        transformed = values ** powers[:, None]
        skews = np.abs(
            ((transformed - transformed.mean(axis=1, keepdims=True)) ** 3).mean(axis=1)
            / transformed.std(axis=1) ** 3
        )
        assert len(values) == row["value_count"] and skews[0] < skews.min() + 0.002


def test_mixture_components_match_log_duration_moments(spark, data_dir):
    components = collect_dicts(learned.mixture_modes(spark, str(data_dir)))
    log_durations = np.log(positive_answers(data_dir, "duration_s"))
    weight, mean, stddev = (
        np.array([row[name] for row in components])
        for name in ("weight", "log_mean", "log_stddev")
    )
    assert (weight @ mean, weight @ (mean**2 + stddev**2)) == pytest.approx(
        (log_durations.mean(), (log_durations**2).mean())
    )
    assert mean[1] - mean[0] > stddev.sum()
