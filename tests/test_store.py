"""Tests that writes to stored tables are atomic and idempotent."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from colscope.sources import store
from colscope.sources.store import output_table, publish, read_output
from tests.helpers import table


def create_key_value_df(spark, *rows):
    return table(spark, "key string, value int", rows, partitions=1)


def collect_sorted(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_rerun_replaces_table_without_deleting_files(spark, tmp_path):
    output_dir = str(tmp_path / "odd [name] {here}")
    publish(create_key_value_df(spark, ("a", 1)), output_dir, "result")
    files_before = set(Path(output_dir).rglob("*"))
    publish(create_key_value_df(spark, ("b", 2)), output_dir, "result")
    assert collect_sorted(read_output(spark, output_dir, "result")) == [("b", 2)]
    assert files_before < set(Path(output_dir).rglob("*"))


def test_failed_write_leaves_table_unchanged(spark, output_dir):
    publish(create_key_value_df(spark, ("a", 1)), output_dir, "result")
    with pytest.raises(PySparkException):
        publish(
            create_key_value_df(spark, ("b", 0)).selectExpr(
                "key", "int(1 / value) AS value"
            ),
            output_dir,
            "result",
        )
    assert collect_sorted(read_output(spark, output_dir, "result")) == [("a", 1)]
    publish(create_key_value_df(spark, ("c", 3)), output_dir, "result")
    assert collect_sorted(read_output(spark, output_dir, "result")) == [("c", 3)]


def test_append_with_existing_label_overwrites_only_that_label(spark, output_dir):
    log_table = output_table(spark, output_dir, "log")
    for label, row in [("día 1/a", ("a", 1)), ("two", ("b", 2)), ("día 1/a", ("a", 3))]:
        log_table.append(create_key_value_df(spark, row), label)
    assert collect_sorted(log_table.read()) == [("a", 3), ("b", 2)]
    assert log_table.labels() == {"día 1/a", "two"}


def test_upsert_keeps_latest_row_per_key_and_compacts_commits(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(store, "MOST_LIVE_COMMITS", 2)
    counts_table = output_table(spark, output_dir, "counts", ["key"])
    batches = [[("a", 1), (None, 1)], [("b", 2), (None, 2)], [("a", 3)], [("b", 4)]]
    for batch_id, rows in enumerate(batches):
        counts_table.upsert(create_key_value_df(spark, *rows), str(batch_id))
        assert len(counts_table.folders()) <= 2
    assert collect_sorted(counts_table.read()) == [("a", 3), ("b", 4), (None, 2)]
    assert collect_sorted(read_output(spark, output_dir, "counts")) == collect_sorted(
        counts_table.read()
    )
    assert collect_sorted(counts_table.read(before="2")) == [
        ("a", 1),
        ("b", 2),
        (None, 2),
    ]
    assert counts_table.superseded() == [
        commit.folder for commit in counts_table.commits()[:3]
    ]


def test_reading_unwritten_table_requires_schema(spark, output_dir):
    unwritten_table = output_table(spark, output_dir, "nothing")
    assert unwritten_table.read(schema="key string").collect() == []
    with pytest.raises(FileNotFoundError):
        unwritten_table.read()
