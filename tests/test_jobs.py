"""Tests for batch job outputs, failure recovery and idempotency."""

import datetime as dt
import math
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from colscope.cli import main
from colscope.jobs import cleaning, ingest
from colscope.jobs.loads import DailyProfile, RunningMoments
from colscope.jobs.merge import merge_changes
from colscope.jobs.recipe import apply_recipe, write_recipe
from colscope.jobs.report import profile_catalog, write_report
from colscope.jobs.standardize import standardize_values
from colscope.jobs.validation import write_baseline, validate_days
from colscope.jobs.versions import compare_versions, write_version
from colscope.operators.changes import ChangeFeed
from colscope.operators.imputation import apply_fills
from colscope.operators.outliers import collect_fences
from colscope.plans.settings import session_options
from colscope.sources.exports import ExportLayout, read_export_files
from colscope.sources.store import StoredTable, output_table, read_output
from tests.helpers import assert_has, df_from_columns, collect_by_key, table

NAN, INF = math.nan, math.inf


@pytest.fixture
def written(spark, output_dir):
    """Return a function that reads selected columns of an output table as a Counter of row tuples."""
    return lambda name, *columns: Counter(
        map(tuple, read_output(spark, output_dir, name).select(*columns).collect())
    )


@pytest.fixture
def layout(spark):
    return ExportLayout(StructType.fromDDL("price double, units bigint, note string"))


def day(day_of_month: int) -> dt.date:
    return dt.date(2024, 1, day_of_month)


def test_write_report_validates_input_and_overwrites_output(
    spark, tmp_path, output_dir, written
):
    expected_schema = StructType.fromDDL("word string, x double")
    for name, rows in {
        "first": [(1, 1.0, "a")],
        "second": [(1, NAN, "low"), (2, 2.5, "b")],
    }.items():
        table(spark, "id int, x double, word string", rows).write.parquet(
            str(tmp_path / name)
        )
        write_report(
            spark,
            str(tmp_path / name),
            "sales",
            output_dir,
            expected=expected_schema,
            order_by="id",
        )

    with pytest.raises(TypeError, match="x:bigint"):
        write_report(
            spark,
            str(tmp_path / "first"),
            "sales",
            output_dir,
            expected=StructType.fromDDL("x bigint"),
        )
    with pytest.raises(ValueError, match="allow_wide"):
        write_report(spark, str(tmp_path / "first"), "sales", output_dir, max_columns=2)
    assert written("profile", "position", "column_name", "median") == Counter(
        [(1, "word", None), (2, "x", 2.5)]
    )
    assert written("overview", "*") == Counter([("sales", 2, 2, 4, 1, 25.0)])
    assert written("diagnosis", "column_name", "severity") == Counter(
        [("word", "OK"), ("x", "ALTO")]
    )


def test_cli_report_profiles_csv_file(spark, tmp_path, output_dir, written, capsys):
    (tmp_path / "sizes.csv").write_text("size,weight\nsmall,1.5\nlarge,\n")
    main(
        ["report", str(tmp_path / "sizes.csv"), "sizes", output_dir, "--format", "csv"]
    )
    assert "Categórica-Ordinal" in capsys.readouterr().out
    assert written("overview", "missing_cells") == Counter([(1,)])


def test_profile_catalog_resumes_after_failure(spark, tmp_path, output_dir, written):
    def append_rows(name: str, count: int) -> None:
        spark.range(count).write.mode("append").parquet(
            str(tmp_path / f"{name}.parquet")
        )

    append_rows("a", 1)
    with pytest.raises(AnalysisException):
        profile_catalog(spark, str(tmp_path), output_dir, ["a", "b"])
    assert output_table(spark, output_dir, "profiles").labels() == {"a"}

    append_rows("a", 2)
    append_rows("b", 5)
    profile_catalog(spark, str(tmp_path), output_dir)
    assert written("profiles", "table_name", "row_count") == Counter(
        [("a", 1), ("b", 5)]
    )
    append_rows("b", 1)
    profile_catalog(spark, str(tmp_path), output_dir, ["a"], refresh=True)
    assert written("profiles", "table_name", "row_count") == Counter(
        [("a", 3), ("b", 5)]
    )


def test_incremental_load_refreshes_only_affected_days(spark, output_dir, monkeypatch):
    profile = DailyProfile(spark, output_dir, key="id", time="at", columns=["x"])
    schema = "id int, at date, x double"
    profile.add_load(
        table(spark, schema, [(1, day(1), 1.0), (2, day(2), 5.0), (3, None, NAN)]),
        "first",
    )
    late_df = table(spark, schema, [(1, day(1), 1.0), (4, day(1), 2.0), (5, None, 7.0)])

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(StoredTable, "upsert", lambda *args: 1 / 0)
        profile.add_load(late_df, "late")
    for load_name in ("late", "late", "late, sent again"):
        profile.add_load(late_df, load_name)

    daily_stats = {
        date: (row["row_count"], row["median"])
        for date, row in collect_by_key(profile.read(), "day").items()
    }
    assert daily_stats == {day(1): (2, 1.5), day(2): (1, 5), None: (2, 7)}
    assert len(profile.table.commits()) == 3
    assert set(
        collect_by_key(spark.read.parquet(profile.table.folders()[1]), "day")
    ) == {day(1), None}


def test_running_moments_handle_out_of_order_empty_and_repeated_loads(
    spark, output_dir
):
    loads = {
        day(3): [1e9 + 4, 1e9 + 100],
        day(1): [NAN],
        day(2): [1e9 + 1, 1e9 + 2, 1e9 + 3],
        day(4): [],
    }
    for load_start, values in [*loads.items(), (day(2), [0.0])]:
        load_df = df_from_columns(
            spark, {"x double": values, "same double": [0.1] * len(values)}
        )
        RunningMoments(spark, output_dir, ["x", "same"]).add_load(load_df, load_start)
    history = collect_by_key(
        RunningMoments(spark, output_dir, ["x", "same"]).history(),
        "load_start",
        "column_name",
    )
    assert len(history) == 6
    assert_has(history[day(1), "x"], value_count=0, mean=None)
    assert_has(
        history[day(3), "x"],
        value_count=5,
        variance=1902.5,
        skewness=2.2324,
        kurtosis=4.9869,
    )
    assert_has(history[day(3), "same"], variance=0, skewness=None)


def test_merge_changes_is_idempotent(spark, output_dir, written):
    feed = ChangeFeed(key="id", values=["x"], order=["at", "number"])
    target_df = table(
        spark,
        "id int, x int, other string",
        [(1, 10, "a"), (1, 10, "a"), (2, 20, "b"), (3, 30, "c")],
    )
    changes_df = table(
        spark,
        "number int, id int, op string, at int, x int",
        [
            (1, 1, "U", 5, 11),
            (2, 1, "U", 5, None),
            (3, 2, "D", 9, None),
            (4, 2, "U", 1, 21),
            (5, 4, "U", 1, 40),
            (6, 5, "D", 1, None),
            (7, 3, "?", 9, 0),
            (8, 3, None, 9, 0),
        ],
    )
    for _ in range(2):
        merge_changes(target_df, changes_df, feed, output_dir)
        target_df = read_output(spark, output_dir, "merged")
        assert written("merged", "*") == Counter(
            [(1, None, "a"), (3, 30, "c"), (4, 40, None)]
        )
    assert written("rejected_changes", "number", "reason") == Counter(
        [(7, "unknown operation"), (8, "no operation")]
    )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    files = {
        "a b+c.csv": [f"line {line_no}" for line_no in range(1, 400)],
        "short.csv": ["", "two"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        actual = sorted(map(tuple, read_export_files(spark, str(tmp_path)).collect()))
    assert actual == [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]


def test_every_export_line_is_loaded_skipped_or_quarantined(
    spark, tmp_path, layout, output_dir, written
):
    # The malformed lines are synthetic test data.
    lines = [
        layout.header,
        " 1.5 ; 2 ;ok",
        "NA;;NaN",
        "",
        layout.header,
        "1,5;2;x",
        "1;2.0;x",
        "1;2",
    ]
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "till.csv").write_text("\n".join(lines))
    for _ in range(2):
        stats = collect_by_key(
            ingest.load_exports(spark, str(tmp_path / "exports"), layout, output_dir),
            "column_name",
        )
    assert_has(
        stats["price"],
        good_lines=2,
        bad_lines=3,
        skipped_lines=3,
        missing_count=1,
        mean=1.5,
    )
    assert written("rows", "line_no", "price", "units", "note") == Counter(
        [(2, 1.5, 2, "ok"), (3, None, None, None)]
    )
    reasons = {
        6: "price is not a double",
        7: "units is not a bigint",
        8: "expected 3 fields, found 2",
    }
    assert written("quarantine", "line_no", "reason") == Counter(reasons.items())


def test_named_loads_append_idempotently(spark, layout, output_dir, written):
    for load_name in ("monday", "tuesday", "monday"):
        lines_df = table(
            spark,
            "file_name string, line_no int, raw_line string",
            [(load_name, 1, "1;2;x")],
        )
        ingest.gate_exports(spark, lines_df, layout, output_dir, load_name)
    assert written("rows", "file_name") == Counter([("monday",), ("tuesday",)])


def test_quality_gate_rejects_entire_files(spark, layout, output_dir, written):
    files = {
        "good": ["1;1;a"] * 3 + ["?"],
        "gappy": [layout.header, " 1;;a ", ""],
        "bare": [layout.header],
    }
    lines = [
        (name, *line)
        for name, raw_lines in files.items()
        for line in enumerate(raw_lines, 1)
    ]
    lines_df = table(spark, "file_name string, line_no int, raw_line string", lines)
    ingest.gate_exports(spark, lines_df, layout, output_dir)
    expected = [("good", 25, True), ("gappy", 33.33, False), ("bare", 0, False)]
    assert written("verdicts", "file_name", "lost_pct", "accepted") == Counter(expected)
    assert written("rows", "file_name", "price") == Counter({("good", 1.0): 3})
    assert written("quarantine", "raw_line") == Counter([("?",)])
    assert written("held_back", "*") == Counter(
        line for line in lines if line[0] != "good"
    )


def test_invalid_payloads_are_quarantined(spark, output_dir, written):
    payloads_df = table(
        spark,
        "id int, body string",
        enumerate(['{"a": 1, "a": 2}', '{"a": ', "[]", None]),
    )
    ingest.profile_payloads(payloads_df, "body", ["id"], output_dir)
    assert written("quarantine", "*") == Counter([(1, '{"a": '), (2, "[]")])


def test_pruning_preserves_rows_and_types_of_retained_columns(
    spark, output_dir, written
):
    columns = {
        "zero double": [0.0, -0.0, 0.0, NAN],
        "a tinyint": [1, 1, 2, None],
        "few int": [1],
        "b string": "xxyy",
    }
    decisions = collect_by_key(
        cleaning.prune_columns(df_from_columns(spark, columns), output_dir),
        "column_name",
    )
    actions = {
        name: (row["action"], row["new_position"]) for name, row in decisions.items()
    }
    assert actions == dict(
        zero=("drop_constant", None),
        a=("keep", 1),
        few=("drop_missing", None),
        b=("keep", 2),
    )
    assert read_output(spark, output_dir, "pruned").dtypes == [
        ("a", "tinyint"),
        ("b", "string"),
    ]
    assert written("pruned", "*") == Counter(
        [(1, "x"), (1, "x"), (2, "y"), (None, "y")]
    )

    cleaning.prune_columns(df_from_columns(spark, {"same int": [1, 1]}), output_dir)
    with pytest.raises(FileNotFoundError):
        read_output(spark, output_dir, "pruned")


def test_saved_fill_values_apply_to_new_data(spark, output_dir, written):
    schema = "id int, shop int, x double, word string"
    rows = [
        (1, 1, 1.0, "b"),
        (2, 1, 2.0, "a"),
        (3, 1, NAN, None),
        (4, None, 9.0, "a"),
        (5, 2, INF, None),
    ]
    cleaning.impute(
        table(spark, schema, [*rows, rows[0]]),
        "id",
        ["x", "word"],
        ["shop"],
        output_dir,
    )
    imputed = collect_by_key(read_output(spark, output_dir, "filled"), "id")
    assert_has(imputed[3], shop=1, x=1.5, x_filled=True, word="b", word_filled=True)
    assert_has(imputed[5], x=INF, x_filled=False, word="a")

    fill_dfs = (
        read_output(spark, output_dir, name)
        for name in ("group_fills", "overall_fills")
    )
    new_rows = collect_by_key(
        apply_fills(
            table(spark, schema, [(6, 1, None, ""), (7, None, None, None)]), *fill_dfs
        ),
        "id",
    )
    assert_has(new_rows[6], x=1.5, word="", word_filled=False)
    assert_has(new_rows[7], x=2, word="a")


def test_standardize_values_normalizes_spellings_and_nulls_placeholders(
    spark, output_dir, written
):
    rows = [
        ("Alto", -999, "N/A"),
        ("Alto", 1, "x"),
        (" ALTO", 2, "X"),
        ("N/A ", 3, "x"),
        ("bajo", None, "x"),
    ]
    standardize_values(
        table(spark, "word string, x int, other string", rows),
        ["word", "x"],
        output_dir,
    )
    expected = [
        ("Alto", None, "N/A"),
        ("Alto", 1, "x"),
        ("Alto", 2, "X"),
        (None, 3, "x"),
        ("bajo", None, "x"),
    ]
    assert written("standardized", "*") == Counter(expected)
    assert written("spellings", "value", "canonical") == Counter(
        [("Alto", "Alto"), (" ALTO", "Alto")]
    )


def test_caps_only_finite_outliers(spark, output_dir, written):
    values = [1.0, 2.0, 3.0, 4.0, 100.0, INF, None]
    cleaning.cap_outliers(
        table(spark, "id int, x double", enumerate(values)), ["x"], output_dir
    )
    assert written("capped", "*") == Counter(enumerate([1, 2, 3, 4, 7, INF, None]))
    assert collect_fences(read_output(spark, output_dir, "fences")) == {"x": (-1, 7)}


def test_readings_are_split_into_clean_and_quarantined(spark, output_dir, written):
    rows = [
        (1, event_time, 0, x)
        for event_time, x in enumerate([1.0, 2.0, 3.0, 4.0, 100.0, 5.0])
    ]
    rows += [(1, 5, 1, None), (1, 0, 0, NAN), (2, 0, 0, INF)]
    readings_df = table(spark, "meter int, at int, arrival int, x double", rows)
    for _ in range(2):
        counts = collect_by_key(
            cleaning.quarantine_outliers(
                readings_df, "x", ["meter"], "at", "arrival", output_dir
            ),
            "meter",
        )
    assert_has(
        counts[1],
        superseded_rows=2,
        missing_rows=1,
        outlier_rows=1,
        clean_rows=4,
        clean_max=4,
    )
    assert written("clean", "*") == Counter(rows[:4])
    assert written("quarantine", "x", "reason") == Counter(
        [(100, "outlier"), (None, "missing"), (INF, "outlier")]
    )


def test_days_that_fail_validation_are_fully_quarantined(
    spark, tmp_path, output_dir, written
):
    schema = "at date, x int, word string"
    baseline_dir = str(tmp_path / "baseline")
    write_baseline(
        table(spark, schema, [(day(1), x, "a") for x in range(10)]),
        ["x", "word"],
        baseline_dir,
    )
    anomalous_rows = [
        (day(2), 99, "new"),
        *[(day(3), 99, "a")] * 2,
        *[(day(4), 1, "new")] * 2,
        (day(5), None, "a"),
    ]
    rows = (
        anomalous_rows
        + [(day(day_of_month), 1, "a") for day_of_month in (2, 3, 4, 5)] * 9
    )
    results_df = validate_days(
        table(spark, schema, rows), "at", baseline_dir, output_dir
    )
    failures = collect_by_key(results_df.where("NOT passed"), "day", "column_name")
    assert set(failures) == {(day(3), "x"), (day(4), "word"), (day(5), "x")}
    assert written("accepted", "*") == Counter(row for row in rows if row[0] == day(2))
    assert written("quarantine", "*") == Counter(
        row for row in rows if row[0] != day(2)
    )


def test_compare_versions_detects_schema_changes_from_saved_profiles(spark, output_dir):
    write_version(
        table(spark, "a int, b double, c string, d int", [(1, 1.0, "x", 1)]),
        "old",
        output_dir,
    )
    write_version(table(spark, "mistake int", []), "new", output_dir)
    write_version(
        table(spark, "c string, b double, a bigint, D int", [("y", 1.5, 1, 1)]),
        "new",
        output_dir,
    )
    diff = collect_by_key(
        compare_versions(spark, output_dir, "old", "new"), "column_name"
    )
    assert {
        name: (row["status"], row["storage_changed"], row["variable_changed"])
        for name, row in diff.items()
    } == {
        "a": ("changed", True, False),
        "b": ("changed", False, True),
        "c": ("same", False, False),
        "d": ("gone", None, None),
        "D": ("new", None, None),
    }
    assert_has(
        diff["a"],
        old_position=1,
        new_position=3,
        old_storage_type="int",
        new_storage_type="bigint",
    )
    with pytest.raises(FileNotFoundError, match="newer"):
        compare_versions(spark, output_dir, "old", "newer")


def test_saved_recipe_cleans_new_data_and_logs_every_change(spark, output_dir, written):
    schema = "id int, x int, word string, none double, other string"
    baseline_rows = [
        (1, 1, "B "),
        (2, 2, "a"),
        (3, 3, "n/a"),
        (4, 4, "N/A"),
        (5, 5, "?"),
        (6, -999, None),
    ]
    write_recipe(
        table(spark, schema, baseline_rows), ["x", "word", "none"], "id", output_dir
    )
    new_df = table(
        spark,
        schema,
        [
            (7, 99, " New", 1e9, " ?"),
            (8, -999, None, INF, None),
            (9, 7, "a", None, "x"),
        ],
    )
    for _ in range(2):
        cleaned_df = apply_recipe(new_df, "id", output_dir, output_dir)
    assert sorted(cleaned_df.collect()) == [
        (7, 7.0, "new", 1e9, " ?", [], ["x"]),
        (8, 3.0, "b", None, None, ["x", "word"], []),
        (9, 7.0, "a", None, "x", [], []),
    ]
    assert sorted(written("changes", "*").elements()) == [
        (7, "word", " New", "new", "folded"),
        (7, "x", "99", "7.0", "capped"),
        (8, "none", "Infinity", None, "blanked"),
        (8, "word", None, "b", "filled"),
        (8, "x", "-999", "3.0", "filled"),
    ]
    assert written("profile", "stage", "column_name", "max_value") > Counter(
        [("before", "x", 99), ("after", "x", 7)]
    )
    with pytest.raises(ValueError, match="word"):
        apply_recipe(new_df.drop("word"), "id", output_dir, output_dir)
