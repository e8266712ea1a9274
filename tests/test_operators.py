"""Tests for operator edge cases not covered by the sample tables."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql.functions import lit
from colscope.operators.categories import ordinal_distribution, spelling_variants
from colscope.operators.drift import (
    category_drift,
    distribution_distance,
    monthly_drift,
)
from colscope.operators.keys import audit_duplicates
from colscope.operators.nested import json_key_profile, nested_profile
from colscope.operators.numeric import histograms, weighted_summary
from colscope.operators.outliers import outlier_rows
from colscope.operators.series import missing_runs, time_coverage
from colscope.operators.shape import shape_by_group, skew_transforms, symmetrizing_power
from colscope.operators.sheets import profile_sheets, text_formats
from colscope.operators.trailing import trailing_outliers
from colscope.operators.trimming import trim_outliers
from colscope.plans.settings import SLICE_ROWS_KEY, session_options
from tests.helpers import (
    assert_has,
    df_from_columns,
    collect_by_key,
    collect_dicts,
    table,
)

NAN, INF = math.nan, math.inf


def skewness(values: np.ndarray) -> float:
    deviations = values - values.mean()
    n = len(values)
    return (
        (deviations**3).mean()
        / (deviations**2).mean() ** 1.5
        * math.sqrt(n * (n - 1))
        / (n - 2)
    )


def test_outliers_include_infinities_but_not_boundary_values(spark):
    values = [1.0] * 9 + [1 + 5e-7, 2.0, -INF, NAN]
    df = df_from_columns(
        spark,
        {"id int": list(range(13)), "x double": values, "no_fences double": [INF]},
    )
    outliers = collect_by_key(outlier_rows(df, ["id"], ["x", "no_fences"]), "id")
    assert {key: (row["side"], row["fence"]) for key, row in outliers.items()} == {
        10: ("high", 1),
        11: ("low", 1),
    }


def test_trimming_removes_masked_outliers(spark):
    (result,) = collect_dicts(
        trim_outliers(
            df_from_columns(spark, {"x int": [1, 2, 3, 4, 5, 6, 14, 1000]}), "x"
        )
    )
    assert_has(
        result,
        rounds=2,
        kept_count=6,
        removed_count=2,
        low_fence=-1.5,
        high_fence=8.5,
        mean=3.5,
    )


@pytest.mark.parametrize("task_limit", ["20", "1000"])
def test_trimming_iterates_until_convergence(spark, task_limit):
    inliers = values = 1.7 ** np.arange(600.0)
    iterations = 0
    while (
        is_inlier := inliers <= np.percentile(inliers, [25, 75]) @ [-1.5, 2.5]
    ).sum() < len(inliers):
        inliers = inliers[is_inlier]
        iterations = iterations + 1
    with session_options(spark, {SLICE_ROWS_KEY: task_limit}):
        (result,) = collect_dicts(
            trim_outliers(df_from_columns(spark, {"x double": values}), "x")
        )
    assert iterations > 15
    assert_has(result, rounds=iterations, kept_count=len(inliers), mean=inliers.mean())


def test_trailing_window_excludes_current_day(spark):
    prices = [(1, 10.0), (1, 20.0), (3, 100.0), (4, 100.0), (7, 5.0)]
    df = table(
        spark, "sold date, x double", ((dt.date(2024, 1, day), x) for day, x in prices)
    )
    daily_stats = {
        day.day: row
        for day, row in collect_by_key(
            trailing_outliers(df, "x", "sold", days=2), "day"
        ).items()
    }
    assert_has(
        daily_stats[3], window_count=2, low_fence=5, high_fence=25, outlier_count=1
    )
    assert_has(daily_stats[4], window_count=1, low_fence=100, outlier_count=0)
    for day in (1, 7):
        assert_has(daily_stats[day], window_count=0, low_fence=None, outlier_count=None)


def test_weighted_summary_handles_large_weights_without_exploding_rows(spark):
    df = table(
        spark,
        "x double, units bigint",
        [(1.0, 3 * 10**12), (9.0, 10**12 - 1), (5.0, 0), (7.0, -999)],
    )
    (summary,) = collect_dicts(weighted_summary(df, "x", "units"))
    assert_has(
        summary,
        unit_count=4 * 10**12 - 1,
        median=1,
        q3=1,
        mean=3,
        outlier_units=10**12 - 1,
    )
    with pytest.raises(TypeError, match="integer"):
        weighted_summary(df, "units", "x")


def test_histogram_with_zero_iqr_has_one_inner_bin(spark):
    bins = collect_by_key(
        histograms(df_from_columns(spark, {"x int": [-5, 1, 1, 1, 1, 9]}), bins=4),
        "bin",
    )
    assert {bin_index: row["freq"] for bin_index, row in bins.items()} == {
        -1: 1,
        0: 4,
        4: 1,
    }


def test_shape_statistics_are_shift_invariant(spark):
    values = [0.0, 0.25, 0.25, 1.5, 4.0, 4.125]
    df = table(
        spark,
        "offset double, x double",
        ((offset, offset + x) for offset in (0.0, 1e12) for x in values),
    )
    stats = collect_by_key(shape_by_group(df, "x", ["offset"]), "offset")
    assert stats[1e12]["variance"] == pytest.approx(np.var(values, ddof=1), rel=1e-13)
    assert_has(
        stats[1e12],
        **{name: stats[0.0][name] for name in ("skewness", "kurtosis", "value_range")},
    )


def test_skew_transforms_prefers_simplest_transform_on_ties(spark):
    df = df_from_columns(
        spark, {"two_levels double": [0.3, 0.3, 0.3, 7.7, -1.0], "empty double": []}
    )
    best_transforms = {
        row["column_name"]: row["transform"]
        for row in collect_dicts(skew_transforms(df).where("best"))
    }
    assert best_transforms == {"two_levels": "none", "empty": "none"}


def test_symmetrizing_power_matches_grid_search(spark):
    rng = np.random.default_rng(3)
    samples = {
        "lognormal": rng.lognormal(8, 1, 400),
        "squares": rng.normal(10, 2, 400) ** 2,
        "hopeless": 100 - rng.exponential(1, 400),
    }
    columns = {
        f"{name} double": [*values, 0.0, -1.0, INF] for name, values in samples.items()
    }
    df = df_from_columns(spark, {**columns, "binary double": [1.0, 2.0, 2.0]})
    powers = collect_by_key(symmetrizing_power(df), "column_name")
    grid = np.linspace(-3, 3, 12_000)
    for name, values in samples.items():
        centered_logs, power = (
            np.log(values) - np.log(values).mean(),
            powers[name]["power"],
        )
        assert power == pytest.approx(
            min(grid, key=lambda p: abs(skewness(np.expm1(p * centered_logs) / p))),
            abs=0.001,
        )
        skewness_after = round(skewness(np.expm1(power * centered_logs) / power), 4)
        assert_has(
            powers[name],
            value_count=400,
            skewness_before=round(skewness(values), 4),
            skewness_after=skewness_after,
        )
    assert powers["hopeless"]["power"] == 3
    assert_has(powers["binary"], value_count=3, power=None, skewness_before=None)


def test_spelling_variants_normalizes_case_spaces_and_unicode(spark):
    df = df_from_columns(
        spark,
        {"word string": ["café", "café", "CAFÉ ", "cafe", "", " ", "té\t", "té"]},
    )
    mapping = {
        row["value"]: row["canonical"] for row in collect_dicts(spelling_variants(df))
    }
    assert mapping == {"café": "café", "CAFÉ ": "café", "": "", " ": ""}


def test_ordinal_median_is_first_level_reaching_50_cumulative_percent(spark):
    df = df_from_columns(spark, {"size string": [" S", "l", "?", None]})
    levels = [
        tuple(row.values())
        for row in collect_dicts(ordinal_distribution(df, "size", ["s", "m", "l"]))
    ]
    assert levels == [
        (1, "s", 1, 50, True),
        (2, "m", 0, 50, False),
        (3, "l", 1, 100, False),
    ]


def test_nested_profile_finds_leaf_fields_at_any_depth(spark):
    schema = "flat int, `a.b` struct<c:array<struct<d:double,e:array<string>>>>, tags map<string,int>"
    rows = [
        (1, {"c": [{"d": 1.0, "e": ["x", None]}, {"d": INF, "e": []}, None]}, {"k": 2}),
        (2, None, None),
    ]
    leaf_profiles = collect_by_key(
        nested_profile(table(spark, schema, rows)), "field_path"
    )
    assert set(leaf_profiles) == {
        "a.b.c[].d",
        "a.b.c[].e[]",
        "tags.keys[]",
        "tags.values[]",
    }
    assert_has(
        leaf_profiles["a.b.c[].d"],
        slot_count=3,
        missing_count=1,
        distinct_count=2,
        max_value=1,
    )
    assert_has(leaf_profiles["a.b.c[].e[]"], slot_count=2, missing_count=1, median=None)


def test_json_is_parsed_strictly(spark):
    # The invalid payloads are synthetic test data.
    valid = [
        '{"a": 1, "a": 3, "A": "4", "b.c": {"x": 1, "x": 2}}',
        ' {"a": 5e0, "": null}\n',
        "{}",
    ]
    invalid = [
        '{"a": 1} x',
        '{"a": 1}]',
        '{"a": 1},{"a": 1}',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        "[]",
        "",
        None,
    ]
    key_profiles = collect_by_key(
        json_key_profile(
            df_from_columns(spark, {"payload string": valid + invalid}), "payload"
        ),
        "json_key",
    )
    assert set(key_profiles) == {"a", "A", "b.c", ""}
    assert_has(
        key_profiles["a"], object_count=3, absent_count=1, number_count=2, mean=4
    )
    assert_has(key_profiles["A"], string_count=1, mean=None)
    assert_has(key_profiles["b.c"], nested_count=1)
    assert_has(key_profiles[""], null_count=1)


def test_sheet_column_types_are_inferred_from_all_cells(spark):
    values_by_type = {
        "Numérica-Discreta": ["3.0", " 3 ", "-1", ""],
        "Numérica-Continua": ["1", "1.000000000000000000001"],
        "Numérica (vacía)": [],
        "Temporal": ["2024-02-29", "2024-03-10 02:30:00", None],
        "Categórica-Nominal": ["2023-02-29", "2023-02-28"],
        "Categórica-Ordinal": ["1", "Trabajo"],
    }
    cells = [
        (column_id, *cell)
        for column_id, values in enumerate(values_by_type.values())
        for cell in enumerate(values)
    ]
    profiles_df = profile_sheets(
        table(spark, "column_id bigint, expected string", enumerate(values_by_type)),
        table(
            spark,
            "column_id bigint, row_no int, cell string",
            [*cells, (99, 1, "unknown column")],
        ),
    )
    profiles = collect_by_key(profiles_df, "expected")
    assert [profiles[label]["variable_type"] for label in values_by_type] == list(
        values_by_type
    ) and len(profiles) == len(values_by_type)
    assert_has(
        profiles["Numérica-Discreta"],
        row_count=4,
        missing_count=1,
        distinct_count=3,
        top_value="3.0",
        median=3,
    )
    assert_has(profiles["Categórica-Ordinal"], median=None)


def test_missing_runs_and_time_coverage_ignore_duplicate_timestamps_and_dst(spark):
    start = dt.datetime(2024, 3, 10)
    readings = [
        (0, None),
        (1, NAN),
        (1, None),
        (2, None),
        (2, -INF),
        (3, None),
        (7.5, NAN),
    ]
    rows = [(1, start + dt.timedelta(hours=hour), x) for hour, x in readings]
    series_df = table(
        spark, "meter int, at timestamp_ntz, x double", [*rows, (2, start, 1.0)]
    )
    runs = collect_by_key(missing_runs(series_df, "x", "at", ["meter"]), "ongoing")
    assert_has(runs[False], run_start=start, run_length=2)
    assert_has(runs[True], run_start=start + dt.timedelta(hours=3), run_length=2)
    coverage = collect_by_key(time_coverage(series_df, "at", ["meter"]), "meter")
    assert_has(
        coverage[1], time_count=5, usual_step_s=3600, longest_step_s=16_200, gap_count=1
    )
    assert_has(coverage[2], time_count=1, usual_step_s=None, gap_count=0)


def test_audit_duplicates_distinguishes_nan_from_null(spark):
    df = table(
        spark,
        "key double, x double",
        [(0.0, NAN), (-0.0, NAN), (None, NAN), (None, None), (NAN, 1.0)],
    )
    (audit,) = collect_dicts(audit_duplicates(df, ["key"]))
    assert_has(
        audit,
        row_count=5,
        distinct_rows=4,
        distinct_keys=3,
        repeated_keys=2,
        conflicting_keys=1,
    )


def test_drift_handles_missing_comparison_period(spark):
    df = table(
        spark,
        "at date, x int, word string",
        ((dt.date(2024, month, 5), month, "a") for month in (1, 2, 4)),
    )
    drift_by_month = {
        month.month: row
        for month, row in collect_by_key(monthly_drift(df, "at"), "month").items()
    }
    assert_has(drift_by_month[2], missing_pct_change=0, median_shift=None)
    assert_has(drift_by_month[4], missing_pct_change=None)
    assert_has(
        collect_dicts(distribution_distance(df, lit(True)))[0],
        base_count=3,
        current_count=0,
        distance=None,
    )
    assert_has(
        collect_dicts(category_drift(df, lit(True)))[0],
        status="gone",
        current_share=0,
        column_distance=0.5,
    )


def test_text_formats_masks_only_letters_and_digits(spark):
    values = ["-12,50", "C\u00f3d. 007", "CO\u0301D. 1", "-12,50", "", None]
    cells_df = table(
        spark,
        "column_id bigint, row_no int, cell string",
        [(1, *cell) for cell in enumerate(values, 1)],
    )
    assert sorted(text_formats(cells_df).drop("column_id").collect()) == [
        ("", 1, 1, 20.0, "", False),
        ("-9,9", 2, 1, 40.0, "-12,50", True),
        ("a. 9", 2, 2, 40.0, "C\u00f3d. 007", False),
    ]
