"""Test operators on a small DataFrame against hand-calculated expected values."""

import datetime as dt
import math

import pytest

from colscope.operators.categories import ordinal_evidence, text_lengths
from colscope.operators.keys import key_coverage
from colscope.operators.missing import (
    grade_missingness_by_group,
    disguised_missing,
    missing_pairs,
    missing_patterns,
)
from colscope.operators.modes import numeric_modes, top_values, value_counts
from colscope.operators.numeric import box_plots, grouped_summary, outlier_summary
from colscope.operators.outliers import outlier_rows, row_quality
from colscope.operators.profile import temporal_extent, temporal_profile
from colscope.operators.quantiles import percentile_ranks
from colscope.operators.rollup import rollup_summary
from colscope.operators.shape import moment_profile
from tests.helpers import (
    assert_has,
    df_from_columns,
    collect_by_key,
    collect_dicts,
    table,
)

NAN, INF = math.nan, math.inf


@pytest.fixture(scope="module")
def sales(spark):
    columns = {
        "id int": [1, 2, 3, 4, 5, 6, 7, 8],
        "shop int": [1, 1, 1, 1, 1, 2, 2, None],
        "price double": [1.0, 2.0, 3.0, 4.0, 100.0, INF, NAN, -INF],
        "units int": [5, 2, 2, 5, -999, None, None, 7],
        "rating string": ["yellow", " Low", "low", "low", "é", "N/A", None, ""],
        "day date": [dt.date(2024, 1, day) for day in (3, 3, 2, 2, 9)],
    }
    return df_from_columns(spark, columns)


def collect_row_set(df) -> set[tuple]:
    return set(map(tuple, df.collect()))


def test_ordinal_evidence(sales):
    assert collect_row_set(ordinal_evidence(sales)) == {("rating", "low", 4, 3, 3)}


def test_text_lengths(sales):
    assert collect_row_set(text_lengths(sales)) == {
        ("rating", 7, 0, 6, 20 / 7, 3.0, 1, 1, 1)
    }


def test_top_values(sales):
    assert collect_row_set(top_values(sales, count=2, order_by="id")) == {
        ("rating", 1, "low", 2, 28.57, 28.57),
        ("rating", 2, "yellow", 1, 14.29, 42.86),
    }


def test_value_counts(sales):
    counts = collect_row_set(value_counts(sales, ["units"]).drop("column_name"))
    assert counts == {("2", 2, 1), ("5", 2, 1), ("-999", 1, 3), ("7", 1, 3)}


def test_numeric_modes(sales):
    assert collect_row_set(
        numeric_modes(sales, ["id", "shop", "units"], order_by="id")
    ) == {
        ("id", 1, 8, "Multimodal (8 modas)"),
        ("shop", 5, 1, "1"),
        ("units", 2, 2, "Bimodal: [5, 2]"),
    }


def test_percentile_ranks(sales):
    ranks_df = percentile_ranks(sales, "units").select(
        "units", "at_or_below", "cumulative_share", "band"
    )
    assert collect_row_set(ranks_df) == {
        (-999, 1, 1 / 6, 1),
        (2, 3, 0.5, 1),
        (5, 5, 5 / 6, 3),
        (7, 6, 1.0, 4),
    }


def test_box_plots(sales):
    assert collect_row_set(box_plots(sales, "price", ["shop"])) == {
        (1, 5, 1.0, 2.0, 3.0, 4.0, 4.0, 0, 1)
    }


def test_grouped_summary(sales):
    summary_by_shop = collect_by_key(grouped_summary(sales, "price", ["shop"]), "shop")
    assert_has(
        summary_by_shop[1],
        value_count=5,
        mean=22,
        median=3,
        stddev=1902.5**0.5,
        high_fence=7,
        outlier_pct=20,
    )
    assert_has(summary_by_shop[2], value_count=0, mean=None, outlier_pct=None)
    assert set(summary_by_shop) == {1, 2, None}


def test_rollup_summary(sales):
    rollup_df = rollup_summary(sales, "id", "units", ["shop"])
    assert collect_row_set(rollup_df) == {
        ("all", None, 8, 4, 8, 2.75, 4.5, 6.25, 4.5),
        ("shop", 1, 5, 3, 5, 2.0, 3.0, 4.0, 3.0),
        ("shop", 2, 2, 0, 2, 6.25, 6.5, 6.75, 6.5),
        ("shop", None, 1, 1, 1, 8.0, 8.0, 8.0, 8.0),
    }


def test_missing_patterns(sales):
    assert collect_row_set(missing_patterns(sales, "id", ["price", "units"])) == {
        ("00", 0, 6, 75.0, 1),
        ("01", 1, 1, 12.5, 6),
        ("11", 2, 1, 12.5, 7),
    }


def test_missing_pairs(sales):
    assert collect_row_set(missing_pairs(sales, ["id", "shop", "price", "units"])) == {
        ("shop", "price", 1, 1, 0, 0.0, 0.0),
        ("shop", "units", 1, 2, 0, 0.0, 0.0),
        ("price", "units", 1, 2, 1, 0.5, 4.0),
    }


def test_grade_missingness_by_group(sales):
    grades_df = grade_missingness_by_group(sales, ["shop"], ["units"]).select(
        "shop", "missing_pct", "severity", "worse"
    )
    assert collect_row_set(grades_df) == {
        (1, 0.0, "OK", False),
        (2, 100.0, "ALTO", True),
        (None, 0.0, "OK", False),
    }


def test_disguised_missing(sales):
    assert collect_row_set(disguised_missing(sales, ["units", "rating"])) == {
        ("units", 8, 2, 1, "MEDIO", "ALTO"),
        ("rating", 8, 1, 2, "MEDIO", "ALTO"),
    }


def test_key_coverage(spark, sales):
    shops_df = table(spark, "number int", [(1,), (1,), (3,), (None,)])
    assert collect_row_set(key_coverage(sales, "shop", shops_df, "number")) == {
        (8, 1, 2, 5, 2, 1, 5, 1)
    }


def test_row_quality(sales):
    quality_by_id = collect_by_key(row_quality(sales, ["id"], ["price", "units"]), "id")
    assert_has(
        quality_by_id[5],
        missing_cells=0,
        severity="OK",
        outlier_columns=["price", "units"],
    )
    assert_has(
        quality_by_id[6], missing_cells=2, severity="ALTO", outlier_columns=["price"]
    )
    assert_has(quality_by_id[7], missing_cells=4, outlier_columns=[])


def test_moment_profile_includes_infinities_unless_finite_only(sales):
    (unfiltered,), (finite,) = (
        collect_dicts(moment_profile(sales, ["price"], finite_only))
        for finite_only in (False, True)
    )
    assert_has(
        unfiltered,
        value_count=7,
        max_value=INF,
        mean=None,
        variance=None,
        skewness=None,
        kurtosis=None,
    )
    assert_has(
        finite,
        value_count=5,
        max_value=100,
        mean=22,
        variance=1902.5,
        skewness=2.2324,
        kurtosis=4.9869,
    )


def test_outlier_summary_counts_match_outlier_rows(sales):
    assert collect_row_set(outlier_summary(sales, ["price"])) == {
        ("price", 7, -1.0, 7.0, 1, 2, 42.86)
    }
    outliers_df = outlier_rows(sales, ["id"], ["price"]).select("id", "side")
    assert collect_row_set(outliers_df) == {(5, "high"), (6, "high"), (8, "low")}


def test_temporal_profile_and_extent(sales):
    jan_2 = dt.datetime(2024, 1, 2)
    jan_9 = dt.datetime(2024, 1, 9)
    span = "7 days 00:00:00"
    assert collect_row_set(temporal_profile(sales)) == {
        ("day", 5, 3, jan_2, jan_9, span, jan_2, 2, 40.0)
    }
    assert collect_row_set(temporal_extent(sales)) == {
        ("day", str(jan_2), str(jan_9), span)
    }
