"""Check each built-in query that has a SQL equivalent against the result of running that SQL in DuckDB."""

from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from colscope.plans.settings import session_options
from colscope.queries import equivalent_sql, has_equivalent_sql, get_queries
from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from tests.helpers import (
    LARGE_TABLE_CONF,
    assert_same_rows,
    collect_dicts,
    run_duckdb_sql,
)

QUERIES = get_queries()
EXACT_QUERY_NAMES = [name for name in QUERIES if has_equivalent_sql(name)]

# Queries that describe columns or tables return rows even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "profile_table": 13,
    "profile_column": 1,
    "profile_report": 5,
    "profile_wide_table": 69,
    "profile_numeric": 8,
    "profile_categorical": 3,
    "profile_temporal": 7,
    "temporal_extent": 2,
    "column_counts": 7,
    "nested_field_profile": 6,
    "catalog_profile_resume": 47,
    "numeric_summary": 1,
    "central_tendency": 3,
    "dispersion": 8,
    "skewness": 7,
    "kurtosis": 50,
    "summary_rollup": 1,
    "skew_transforms": 15,
    "symmetrizing_power": 5,
    "top_value": 4,
    "numeric_modes": 50,
    "text_length_profile": 21,
    "missing_values": 69,
    "missing_overview": 6,
    "column_diagnosis": 69,
    "variable_types": 26,
    "disguised_missing": 82,
    "prune_columns": 69,
    "outlier_summary": 3,
    "cap_outliers": 2,
    "csv_load_profile": 5,
    "repeated_rows_audit": 3,
    "join_key_coverage": 3,
    "merged_table_profile": 10,
    "distribution_distance": 3,
    "approx_profile": 13,
    "standardize_values": 8,
    "column_associations": 2145,
    "schema_drift": 73,
}


def run_selected_queries(request, spark, data_dir: Path) -> dict[str, Future]:
    """Run the queries for a class's selected tests concurrently, since each is too small to saturate the cores."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]

    def run_query(name: str) -> list[dict]:
        return collect_dicts(QUERIES[name](spark, str(data_dir)))

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in names}


@pytest.mark.parametrize("name", EXACT_QUERY_NAMES)
class TestSampleTables:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, data_root):
        return run_selected_queries(request, spark, data_root / "sf0.01")

    def test_query_agrees_with_sql(self, results, data_root, name):
        expected = run_duckdb_sql(equivalent_sql(name), data_root / "sf0.01")
        assert expected
        assert_same_rows(results[name].result(), expected)


@pytest.fixture(scope="module")
def awkward_dir(data_root, tmp_path_factory):
    return write_edge_case_tables(
        data_root / "sf0.001", tmp_path_factory.mktemp("awkward")
    )


@pytest.mark.parametrize("name", EXACT_QUERY_NAMES)
class TestEdgeCaseTablesWithLargeTablePlans:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, awkward_dir):
        with session_options(spark, LARGE_TABLE_CONF):
            return run_selected_queries(request, spark, awkward_dir)

    def test_query_agrees_with_sql(self, results, awkward_dir, name):
        expected = run_duckdb_sql(equivalent_sql(name), awkward_dir)
        assert expected
        assert_same_rows(results[name].result(), expected)


@pytest.mark.parametrize("name", QUERIES)
class TestEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, data_root, tmp_path_factory):
        return run_selected_queries(
            request,
            spark,
            write_empty_tables(data_root / "sf0.001", tmp_path_factory.mktemp("empty")),
        )

    def test_query_runs(self, results, name):
        assert len(results[name].result()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
