"""Tests for the full profile, using small tables whose statistics can be verified by hand."""

import datetime as dt
import math
import random
from decimal import Decimal
from fractions import Fraction

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, raise_error

import colscope
from colscope.functions import labels
from colscope.operators.profile import PROFILE_COLUMNS, temporal_extent
from colscope.operators.shape import moment_profile
from tests.helpers import (
    assert_has,
    df_from_columns,
    collect_by_key,
    collect_dicts,
    table,
)

NAN, INF = math.nan, math.inf
DST_GAP_TIME = dt.datetime(2024, 3, 10, 2, 30)

# Maps each column's DDL definition to (input values, expected profile fields).
CASES = {
    "long_tail int": (
        [1, 2, 3, 4, 100],
        dict(
            q1=2,
            median=3,
            q3=4,
            low_fence=-1,
            high_fence=7,
            outlier_pct=20,
            variance=1902.5,
            skewness=2.2324,
            kurtosis=4.9869,
            skew_label=labels.RIGHT_TAIL,
            kurtosis_label=labels.HEAVY_TAILS,
            mode_label="Trimodal: [1, 2, 3, 4, 100]",
            top_value=None,
            top_count=None,
        ),
    ),
    "left_tail int": (
        [-1, -2, -3, -4, -100],
        dict(skewness=-2.2324, skew_label=labels.LEFT_TAIL),
    ),
    "on_the_fences int": ([-1, 2, 3, 4, 7], dict(outlier_pct=0)),
    "even_count int": (
        [1, 2, 3, 4],
        dict(median=2.5, q1=1.75, kurtosis=-1.2, kurtosis_label=labels.LIGHT_TAILS),
    ),
    "constant double": (
        [0.1] * 6,
        dict(
            variance=0,
            skewness=None,
            kurtosis=None,
            skew_label=labels.SYMMETRIC,
            kurtosis_label=labels.NORMAL_TAILS,
            mode_label="0.1",
            variable_type=labels.CONTINUOUS,
        ),
    ),
    "one_value int": (
        [1],
        dict(variance=None, stddev=None, skewness=None, median=1, value_range=0),
    ),
    "two_values int": (
        [1, 3],
        dict(skewness=0, kurtosis=-2, mode_label="Bimodal: [1, 3]"),
    ),
    "three_values int": (
        [10, 2, 1],
        dict(skewness=1.6523, kurtosis=-1.5, mode_label="Bimodal: [1, 2, 10]"),
    ),
    "six_modes int": ([1, 2, 3, 4, 5, 6], dict(mode_label="Multimodal (6 modas)")),
    "flag boolean": (
        [False, False, False, False, True],
        dict(
            iqr=0,
            outlier_pct=20,
            missing_pct=16.67,
            mode_label="0",
            variable_type=labels.DISCRETE,
        ),
    ),
    "with_nan double": (
        [1.0, NAN],
        dict(missing_count=5, distinct_count=1, variable_type=labels.DISCRETE),
    ),
    "with_infinity double": (
        [1.0, 2.0, INF],
        dict(
            present_count=3,
            variable_type=labels.CONTINUOUS,
            median=2,
            mean=INF,
            variance=None,
            skewness=None,
            skew_label=labels.SYMMETRIC,
            mode_label="Bimodal: [1.0, 2.0, Infinity]",
        ),
    ),
    "both_infinities double": (
        [-INF, 1.0, 2.0, 3.0, 4.0, INF],
        dict(mean=None, q1=1.25, outlier_pct=33.33),
    ),
    "zeros double": ([0.0, -0.0], dict(distinct_count=1, mode_label="0.0")),
    "single_precision float": ([1.1, 1.1, 2.0], dict(mode_label="1.1")),
    "neighbours bigint": (
        [2**53, 2**53 + 1, 2**53 + 1],
        dict(distinct_count=2, mode_label=str(2**53 + 1)),
    ),
    "far_apart bigint": ([2**63 - 1, -(2**63)], dict(value_range=2.0**64)),
    "offset double": (
        [1e9 + delta for delta in (1, 2, 3, 4, 100)],
        dict(variance=1902.5, kurtosis=4.9869),
    ),
    "money decimal(12,2)": (
        [Decimal("1.50")] * 2,
        dict(mode_label="1.50", mean=1.5, storage_type="decimal(12,2)"),
    ),
    "fine decimal(38,20)": (
        [Decimal(1), Decimal("1.00000000000000000001")],
        dict(distinct_count=2, variable_type=labels.CONTINUOUS),
    ),
    "no_numbers double": (
        [NAN],
        dict(
            variable_type=labels.EMPTY_NUMERIC,
            distinct_count=0,
            mean=None,
            mode_label=None,
            skew_label=None,
        ),
    ),
    "tied string": (
        ["b", "a", "b", "a"],
        dict(top_value="a", mode_label="a", top_count=2, top_pct=50, mean=None),
    ),
    "colours string": (["YELLOW", "red"], dict(variable_type=labels.ORDINAL)),
    "feminine string": (
        ["alta", "baja", ""],
        dict(variable_type=labels.NOMINAL, present_count=3, top_value=""),
    ),
    "digits string": (["1", "2"], dict(variable_type=labels.NOMINAL, min_value=None)),
    "no_text string": (
        [],
        dict(variable_type=labels.NOMINAL, top_value=None, top_count=0, top_pct=0),
    ),
    "bytes binary": (
        [b"\x01\xff"] * 2,
        dict(variable_type=labels.NOMINAL, top_value="01FF"),
    ),
    "duration interval day to second": (
        [dt.timedelta(hours=1)],
        dict(variable_type=labels.NOMINAL, top_count=1),
    ),
    "days date": (
        [dt.date(2024, 1, 2), dt.date(2024, 1, 1)],
        dict(
            variable_type=labels.TEMPORAL,
            top_value="2024-01-01 00:00:00",
            time_span="1 days 00:00:00",
        ),
    ),
    "clock timestamp_ntz": (
        [
            DST_GAP_TIME,
            DST_GAP_TIME + dt.timedelta(days=3, hours=4, minutes=5, seconds=6.5),
        ],
        dict(
            min_time="2024-03-10 02:30:00",
            max_time="2024-03-13 06:35:06.500000",
            time_span="3 days 04:05:06.500000",
        ),
    ),
    "instants timestamp": (
        [dt.datetime(2024, 11, 3, hour, 30, tzinfo=dt.UTC) for hour in (5, 6)],
        dict(
            distinct_count=2,
            min_time="2024-11-03 05:30:00+00:00",
            time_span="0 days 01:00:00",
        ),
    ),
    "no_times timestamp_ntz": (
        [],
        dict(variable_type=labels.TEMPORAL, min_time=None, time_span=None, top_count=0),
    ),
    "lists array<int>": (
        [[1], []],
        dict(
            variable_type=labels.COMPOSITE,
            present_count=2,
            distinct_count=None,
            mode_label=None,
            top_count=None,
        ),
    ),
}


@pytest.fixture(scope="module")
def cases(spark):
    return df_from_columns(
        spark, {column: values for column, (values, _) in CASES.items()}
    )


@pytest.fixture(scope="module")
def case_profiles(cases):
    return collect_by_key(colscope.profile(cases, allow_wide=True), "column_name")


@pytest.mark.parametrize("column", CASES)
def test_column_profile_matches_expected(case_profiles, column):
    assert_has(case_profiles[column.split()[0]], row_count=6, **CASES[column][1])


def test_profile_preserves_input_column_order(cases, case_profiles):
    assert list(case_profiles) == cases.columns
    selected_profiles = collect_dicts(colscope.profile(cases, ["tied", "long_tail"]))
    assert selected_profiles == [case_profiles["long_tail"], case_profiles["tied"]]


def test_lightweight_operators_match_full_profile(cases, case_profiles):
    lightweight_operators = (
        colscope.diagnose,
        colscope.missing_values,
        colscope.column_counts,
        colscope.numeric_profile,
    )
    for operator in (
        *lightweight_operators,
        moment_profile,
        colscope.categorical_profile,
        temporal_extent,
    ):
        for name, row in collect_by_key(operator(cases), "column_name").items():
            assert_has(
                case_profiles[name],
                **{field: row[field] for field in row if field in PROFILE_COLUMNS},
            )
    (summary,) = collect_dicts(colscope.numeric_summary(cases, "long_tail"))
    assert len(summary) == 14
    assert_has(case_profiles["long_tail"], **summary)


def test_ties_are_broken_by_first_occurrence(spark):
    df = table(
        spark,
        "id int, word string, number int",
        [(1, "b", 9), (2, "a", 5), (3, "b", 5), (4, "a", 9)],
    )
    profiles = collect_by_key(colscope.profile(df, order_by="id"), "column_name")
    assert_has(profiles["word"], top_value="b")
    assert_has(profiles["number"], mode_label="Bimodal: [9, 5]")


@pytest.mark.parametrize("operator", [colscope.profile, colscope.categorical_profile])
def test_long_strings_are_compared_and_returned_without_truncation(spark, operator):
    prefix = "é" * 5000
    suffixes = [("b", "x"), ("a", "y"), ("a", "y"), ("b", "z HIGH")]
    rows = [
        (DST_GAP_TIME + dt.timedelta(hours=hour), prefix + a, prefix + b)
        for hour, (a, b) in enumerate(suffixes)
    ]
    df = table(spark, "at timestamp_ntz, tied string, graded string", rows)
    profiles = collect_by_key(operator(df, order_by="at"), "column_name")
    assert_has(
        profiles["tied"],
        distinct_count=2,
        top_value=prefix + "b",
        variable_type=labels.NOMINAL,
    )
    assert_has(
        profiles["graded"],
        distinct_count=3,
        top_value=prefix + "y",
        variable_type=labels.ORDINAL,
    )


@pytest.mark.parametrize("order_by", [None, "same"])
def test_tie_breaking_is_consistent_for_long_and_short_strings(spark, order_by):
    letters = "hgfedcba"
    columns = {
        "short": [letter + "x" * 10 for letter in letters],
        "long": [letter + "x" * 300 for letter in letters],
        "alike_at_first": ["x" * 300 + letter for letter in letters],
        "mixed": [
            "x" * 40 + letter * (300 if letter > "a" else 1) for letter in letters
        ],
        "outnumbered": ["x" * 300 + letter for letter in "hhgfecca"],
    }
    df = df_from_columns(
        spark,
        {
            "same int": [1] * 8,
            **{f"{name} string": texts for name, texts in columns.items()},
        },
    )
    top_values = dict(
        colscope.profile(df, list(columns), order_by=order_by)
        .select("column_name", "top_value")
        .collect()
    )
    assert top_values == {
        name: min(texts, key=lambda text: (-texts.count(text), text))
        for name, texts in columns.items()
    }


def test_report_profiles_dataframe_in_single_scan(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    source_df = spark.range(4).selectExpr(
        "nullif(id, 0) AS x", "repeat('a', 300) AS note", "timestamp_micros(id) AS at"
    )
    report = colscope.report(source_df.mapInArrow(count_rows, source_df.schema))
    profiles = collect_by_key(report.profile, "column_name")
    diagnoses = collect_by_key(report.diagnosis, "column_name")
    assert report.overview.collect() == [("DataFrame", 4, 3, 12, 1, 8.33)]
    assert_has(
        diagnoses["x"],
        table_name="DataFrame",
        variable_type=labels.DISCRETE,
        missing_pct=25,
        severity="MEDIO",
    )
    assert_has(profiles["note"], top_value="a" * 300)
    assert_has(
        profiles["at"],
        top_value="1970-01-01 00:00:00+00:00",
        max_time="1970-01-01 00:00:00.000003+00:00",
    )
    assert rows_read.value == 4
    with pytest.raises(ValueError, match="allow_wide"):
        colscope.report(source_df, "narrow", max_columns=2)
    with pytest.raises(TypeError, match="Spark DataFrame"):
        colscope.report([1, 2])


def test_supports_special_characters_and_internal_column_names(spark):
    names = [
        "a.b",
        "% x",
        "value",
        "freq",
        "column_no",
        "first_seen",
        "it's `odd`",
        "text",
    ]
    df = spark.range(4).select(*((col("id") % 2).alias(name) for name in names))
    profiles = collect_by_key(
        colscope.profile(df, by=["value", "a.b"], order_by="freq"),
        "value",
        "column_name",
    )
    assert {name for _, name in profiles} == set(names) - {"value", "a.b"}
    assert_has(profiles[1, "it's `odd`"], row_count=2, mean=1)
    for operator in (
        colscope.diagnose,
        colscope.missing_values,
        colscope.approx_profile,
    ):
        assert set(collect_by_key(operator(df), "column_name")) == set(names)


def test_supports_uncommon_data_types(spark):
    df = spark.range(4).selectExpr(
        "if(id < 3, 'a', 'A') COLLATE UTF8_LCASE AS collated",
        "NULL AS void",
        "make_ym_interval(0, int(id)) AS months",
        "parse_json(string(id)) AS variant",
        "map(id, id) AS pairs",
    )
    profiles = collect_by_key(colscope.profile(df), "column_name")
    assert [row["distinct_count"] for row in profiles.values()] == [2, 0, 4, None, None]
    assert [row["missing_count"] for row in profiles.values()] == [0, 4, 0, 0, 0]
    estimates = collect_by_key(colscope.approx_profile(df), "column_name")
    assert [estimates[name]["distinct_estimate"] for name in profiles] == [
        2,
        0,
        4,
        4,
        4,
    ]


def test_empty_table_returns_one_profile_row_per_column(cases):
    empty_df = cases.select("long_tail", "tied", "clock").where("false")
    profiles = collect_by_key(colscope.profile(empty_df), "column_name")
    assert list(profiles) == empty_df.columns
    assert_has(
        profiles["long_tail"],
        row_count=0,
        missing_pct=0,
        variable_type=labels.EMPTY_NUMERIC,
    )
    assert {row["severity"] for row in collect_dicts(colscope.diagnose(empty_df))} == {
        "OK"
    }
    (summary,) = collect_dicts(colscope.numeric_summary(empty_df, "long_tail"))
    assert list(summary.values()) == [0] + [None] * 13


def test_table_without_columns_returns_empty_profile(cases):
    for operator in (colscope.profile, colscope.diagnose, colscope.missing_values):
        assert collect_dicts(operator(cases.select())) == []
    assert_has(
        collect_dicts(colscope.missing_overview(cases.select()))[0],
        row_count=6,
        cell_count=0,
        missing_pct=0,
    )


def test_wide_table_is_skipped_without_allow_wide(cases):
    unreadable_df = cases.where(raise_error(lit("the table was read")).isNull())
    profile_df = colscope.profile(unreadable_df)
    assert collect_dicts(profile_df) == []
    assert profile_df.dtypes == colscope.profile(cases, cases.columns[:20]).dtypes


def test_profiles_hundreds_of_columns(spark):
    wide_df = spark.range(200).selectExpr(
        *(f"nullif(id % {modulus}, 0) AS c{modulus}" for modulus in range(2, 402))
    )
    profiles = collect_by_key(colscope.profile(wide_df, allow_wide=True), "column_name")
    assert [row["distinct_count"] for row in profiles.values()] == [
        min(modulus, 200) - 1 for modulus in range(2, 402)
    ]


def test_invalid_input_fails_fast(cases):
    with pytest.raises(TypeError, match="Spark DataFrame"):
        colscope.profile([1, 2])
    with pytest.raises(ValueError, match="repeated"):
        colscope.profile(cases.select("tied", "tied"))
    with pytest.raises(TypeError, match="list of column names"):
        colscope.profile(cases, "tied")
    with pytest.raises(ValueError, match="unknown"):
        colscope.numeric_summary(cases, "nothing")
    with pytest.raises(TypeError, match="numeric"):
        colscope.numeric_summary(cases, "tied")


def test_severity_uses_rounded_missing_percentage(spark):
    missing_counts = {
        "none": 0,
        "one": 1,
        "tie": 50,
        "under_five": 9_989,
        "nearly_five": 9_992,
        "thirty": 60_000,
    }
    df = spark.range(200_000).selectExpr(
        *(
            f"if(id < {count}, NULL, 1) AS {name}"
            for name, count in missing_counts.items()
        )
    )
    diagnoses = {
        row["column_name"]: (row["missing_pct"], row["severity"])
        for row in collect_dicts(colscope.diagnose(df))
    }
    assert diagnoses == {
        "none": (0, "OK"),
        "one": (0, "OK"),
        "tie": (0.02, "BAJO"),
        "under_five": (4.99, "BAJO"),
        "nearly_five": (5, "MEDIO"),
        "thirty": (30, "ALTO"),
    }
    ranked_columns = [
        (row["sort_rank"], row["column_name"])
        for row in collect_dicts(colscope.missing_values(df))
    ]
    assert ranked_columns == list(
        enumerate(["thirty", "nearly_five", "under_five", "tie", "none", "one"], 1)
    )


def test_random_groups_match_pandas(spark):
    rng = random.Random(2)
    samplers = [
        lambda: round(rng.expovariate(0.1), 2),
        lambda: rng.randint(0, 6) / 10,
        lambda: rng.choice([0.0, -0.0, 1.0, NAN, -999.0]),
    ]
    groups = [
        [sampler() for _ in range(rng.randint(8, 40))]
        for sampler in samplers
        for _ in range(200)
    ]
    rows = [
        (group_id, position, x)
        for group_id, group in enumerate(groups)
        for position, x in enumerate(group)
    ]
    df = table(spark, "grp int, id int, x double", rows)
    profiles = collect_by_key(
        colscope.profile(df, ["x"], by=["grp"], order_by="id"), "grp"
    )
    for group_id, group in enumerate(groups):
        values = pd.Series(group).dropna()
        q1, median, q3 = values.quantile([0.25, 0.5, 0.75])
        within_fences = values.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
        expected_stats = dict(
            q1=q1, median=median, q3=q3, mean=values.mean(), variance=values.var()
        )
        expected_stats |= dict(skewness=values.skew(), kurtosis=values.kurt())
        assert_has(
            profiles[group_id],
            **{name: round(stat, 4) for name, stat in expected_stats.items()},
        )
        outlier_pct = float(
            round(Fraction(100 * int((~within_fences).sum()), len(values)), 2)
        )
        assert_has(
            profiles[group_id], outlier_pct=outlier_pct, distinct_count=values.nunique()
        )


def test_profiles_typical_sales_table(spark):
    rng = random.Random(1)
    sales_df = table(
        spark,
        "price double, units bigint, rating string, aisle string, sold_at timestamp_ntz",
        (
            (
                NAN if i < 11 else rng.expovariate(0.01),
                rng.randint(1, 19),
                rng.choice(["Malo", "Regular", "Bueno", "Excelente"]),
                None if i < 6 else rng.choice("ABCD"),
                dt.datetime(2024, 1, 1) + dt.timedelta(hours=i),
            )
            for i in range(500)
        ),
    )
    profiles = collect_by_key(colscope.profile(sales_df), "column_name")
    assert_has(
        profiles["price"],
        variable_type=labels.CONTINUOUS,
        missing_pct=2.2,
        mode_label="Multimodal (489 modas)",
    )
    assert_has(profiles["units"], variable_type=labels.DISCRETE)
    assert_has(profiles["rating"], variable_type=labels.ORDINAL, distinct_count=4)
    assert_has(profiles["aisle"], variable_type=labels.NOMINAL, missing_pct=1.2)
    assert_has(
        profiles["sold_at"],
        max_time="2024-01-21 19:00:00",
        time_span="20 days 19:00:00",
    )
    assert_has(
        collect_dicts(colscope.missing_overview(sales_df))[0],
        cell_count=2500,
        missing_cells=17,
        missing_pct=0.68,
    )
