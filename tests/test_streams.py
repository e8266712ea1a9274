"""Tests that streaming results match batch results regardless of row order, batching or interruptions."""

import random
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from colscope.operators.changes import ChangeFeed
from colscope.plans.settings import session_options
from colscope.queries import equivalent_sql, shop, streams
from colscope.sources import store
from colscope.sources.store import StoredTable, read_output
from colscope.sources.tables import read_parquet_stream
from colscope.streaming.counts import incremental_value_counts
from colscope.streaming.status import series_status
from colscope.streaming.tables import stream_table
from colscope.streaming.tops import running_top_values
from tests.helpers import (
    LARGE_TABLE_CONF,
    assert_has,
    assert_near_quantile,
    measure_bytes_read,
    collect_by_key,
    collect_dicts,
    run_duckdb_sql,
    shuffle_row_counts,
    table,
)

STREAMED_TABLES = {
    "stream_column_diagnosis": "purchases",
    "stream_moments_by_store": "purchases",
    "stream_top_values": "purchases",
    "stream_outlier_alerts": "purchases",
    "stream_daily_profile": "meter_readings",
    "stream_meter_status": "meter_readings",
    "stream_value_counts_upkeep": "purchase_changes",
}


def run_batches_with_failure(
    spark, query, source_dir: Path, table_name: str, work_dir: Path, monkeypatch
):
    """Write a table's rows to three files in random order, running the query after each file.

    The second run fails after its first table commit, before Spark marks the micro-batch as complete.
    """
    input_dir = work_dir / f"{table_name}.parquet"
    output_dir = str(work_dir / "output")
    input_dir.mkdir()
    rows = pq.read_table(source_dir / f"{table_name}.parquet")
    if table_name != "purchases":
        pq.write_table(
            pq.read_table(source_dir / "purchases.parquet"),
            work_dir / "purchases.parquet",
        )
    if query is streams.stream_outlier_alerts:
        is_history = pc.less(
            rows["received_at"], np.datetime64(shop.BASELINE_END, "us")
        )
        pq.write_table(rows.filter(is_history), input_dir / "history.parquet")
        rows = rows.filter(pc.invert(is_history))
    shuffled_indices = random.Random(5).sample(range(len(rows)), len(rows))
    original_commit = StoredTable._commit

    def commit_then_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise RuntimeError("made-up failure")

    for part in range(3):
        pq.write_table(
            rows.take(shuffled_indices[part::3] + shuffled_indices[:50]),
            input_dir / f"{part}.parquet",
        )
        if part == 1:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="made-up failure"
            ):
                patch.setattr(StoredTable, "_commit", commit_then_fail)
                query(spark, str(work_dir), output_dir)
        else:
            result_df = query(spark, str(work_dir), output_dir)
    return result_df


def test_streaming_quartiles_stay_within_error_bound(
    spark, data_root, tmp_path, monkeypatch
):
    query = streams.stream_approx_quartiles
    source_dir = data_root / "sf0.01"
    estimates = collect_by_key(
        run_batches_with_failure(
            spark, query, source_dir, "purchases", tmp_path, monkeypatch
        ),
        "canal",
    )
    channels = run_duckdb_sql(
        "SELECT canal, list(precio) AS xs FROM purchases WHERE isfinite(precio) GROUP BY ALL",
        tmp_path,
    )
    assert len(estimates) == len(channels)
    for channel in channels:
        row = estimates[channel["canal"]]
        prices = channel["xs"]
        assert_has(
            row, value_count=len(prices), min_value=min(prices), max_value=max(prices)
        )
        assert_has(row, high_fence=row["q3"] + 1.5 * (row["q3"] - row["q1"]))
        assert_near_quantile(
            prices, {0.25: row["q1"], 0.5: row["median"], 0.75: row["q3"]}
        )


def test_late_reading_reduces_consecutive_missing_count(spark, tmp_path, output_dir):
    schema = "meter int, at date, arrival int, x double"
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()
    job = series_status(
        read_parquet_stream(spark, str(input_dir), schema),
        "x",
        ["meter"],
        "at",
        "arrival",
        output_dir,
    )
    assert collect_dicts(job.catch_up()) == []

    def ingest_batch(*rows):
        table(spark, schema, rows, partitions=1).write.mode("append").parquet(
            str(input_dir)
        )
        return collect_by_key(job.catch_up(), "meter")

    status = ingest_batch(
        (1, 1, 0, 7.0),
        (1, 2, 0, None),
        (1, 3, 0, None),
        (1, 4, 0, None),
        (2, 1, 0, None),
    )
    assert_has(status[1], last_value=7, missing_since=3)
    status = ingest_batch(
        (1, 3, 1, 5.0), (1, 3, 0, 6.0), (1, 4, 1, None), (1, 2, 1, None)
    )
    assert_has(status[1], last_value=5, missing_since=1)
    assert_has(status[2], last_value=None, last_present_time=None, missing_since=1)
    assert set(
        collect_by_key(spark.read.parquet(job.table.folders()[-1]), "meter")
    ) == {1}


def test_running_stream_updates_only_changed_groups(spark, tmp_path, output_dir):
    schema = "id int, shop int, word string"
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()
    job = running_top_values(
        read_parquet_stream(spark, str(input_dir), schema),
        ["word"],
        ["shop"],
        "id",
        output_dir,
    )
    batches = [
        [(5, 1, "a"), (6, 1, "a"), (7, 1, "b"), (8, 2, "x")],
        [(9, 1, "c"), (3, 2, None)],
        [(1, 1, "b")],
    ]
    snapshots, query = [], job.start()
    try:
        for batch in batches:
            table(spark, schema, batch, partitions=1).write.mode("append").parquet(
                str(input_dir)
            )
            query.processAllAvailable()
            row = collect_by_key(job.table.read(), "shop")[1]
            snapshots.append(
                (row["present_count"], row["distinct_count"], row["top_value"])
            )
    finally:
        query.stop()
    assert snapshots == [(3, 2, "a"), (4, 3, "a"), (5, 3, "b")]
    assert set(collect_by_key(spark.read.parquet(job.table.folders()[-1]), "shop")) == {
        1
    }


def test_out_of_order_update_does_not_undo_delete(spark, tmp_path, output_dir):
    schema = "id int, op string, at int, word string"
    input_dir = str(tmp_path / "arrivals")
    batches = [
        [(1, "D", 5, None), (2, "U", 1, "b")],
        [(1, "U", 4, "c"), (2, "U", 2, "d"), (3, "x", 9, "e")],
    ]
    initial_df = table(
        spark, "id int, word string", [(1, "a"), (2, "a"), (3, "a"), (3, "a")]
    )
    for batch in batches:
        table(spark, schema, batch, partitions=1).write.mode("append").parquet(
            input_dir
        )
        feed = ChangeFeed("id", ["word"], ["at"])
        changes_df = read_parquet_stream(spark, input_dir, schema)
        counts = collect_by_key(
            incremental_value_counts(
                initial_df, changes_df, feed, output_dir
            ).catch_up(),
            "value",
        )
    assert {
        word: (row["start_freq"], row["end_freq"]) for word, row in counts.items()
    } == {
        "a": (3, 1),
        "b": (0, 0),
        "d": (0, 1),
    }
    assert [
        row["op"]
        for row in collect_dicts(read_output(spark, output_dir, "rejected_changes"))
    ] == ["x"]


@pytest.mark.parametrize(("hot_copies", "expected"), [(0, [1000]), (5000, [1001, 2])])
def test_initial_load_shuffles_rows_once_and_deduplicates_hot_keys_first(
    spark, tmp_path, output_dir, monkeypatch, hot_copies, expected
):
    committed_dfs = []
    original_commit = StoredTable._commit

    def record_and_commit(stored_table, df, *args, **kwargs):
        committed_dfs.append(df)
        return original_commit(stored_table, df, *args, **kwargs)

    monkeypatch.setattr(StoredTable, "_commit", record_and_commit)
    initial_df = spark.range(-hot_copies, 1000, numPartitions=2).selectExpr(
        "greatest(id, -1) AS id", "'a' AS word"
    )
    changes_df = read_parquet_stream(
        spark, str(tmp_path), "id bigint, op string, at int, word string"
    )
    with session_options(spark, LARGE_TABLE_CONF):
        incremental_value_counts(
            initial_df, changes_df, ChangeFeed("id", ["word"], ["at"]), output_dir
        )
    assert shuffle_row_counts(committed_dfs[0]) == expected


@pytest.mark.parametrize("options", [{}, LARGE_TABLE_CONF])
def test_initial_load_counts_distinct_rows_with_null_or_duplicate_keys(
    spark, tmp_path, options
):
    rows = [(None, "a", 1.0), (None, "b", None), (1, "a", 0.0), (1, "a", -0.0)] * 30
    rows += [(2, "", float("nan")), (3, None, None), (4, "a", 1.0), (4, "A", 1.0)] * 2
    changes_df = read_parquet_stream(
        spark, str(tmp_path), "id int, op string, at int, word string, x double"
    )

    def compute_initial_counts(rows: list[tuple], name: str) -> dict[str, int]:
        initial_df = table(spark, "id int, word string, x double", rows)
        feed = ChangeFeed("id", ["word", "x"], ["at"])
        with session_options(spark, options):
            job = incremental_value_counts(
                initial_df, changes_df, feed, str(tmp_path / name)
            )
        return {
            value: row["start_freq"]
            for value, row in collect_by_key(job.table.read(), "value").items()
        }

    assert compute_initial_counts(rows, "odd") == {
        "a": 3,
        "A": 1,
        "b": 1,
        "": 1,
        "0.0": 1,
        "1.0": 3,
    }
    assert compute_initial_counts([], "empty") == {}


def assert_minimal_batch_io(spark, output_dir: str, write_batch) -> None:
    """Assert that a batch reads under 10% of the bytes of a full scan and grows the stored tables by under 0.5%."""
    files = list(Path(output_dir).rglob("*.parquet"))
    stored_bytes = sum(path.stat().st_size for path in files)
    stored_dfs = [
        spark.read.parquet(str(directory))
        for directory in {path.parent for path in files}
    ]
    full_scan_bytes = sum(
        measure_bytes_read(spark, df.write.format("noop").mode("append").save)
        for df in stored_dfs
    )
    assert full_scan_bytes >= stored_bytes
    assert measure_bytes_read(spark, write_batch) < full_scan_bytes / 10
    assert (
        sum(path.stat().st_size for path in Path(output_dir).rglob("*.parquet"))
        < 1.005 * stored_bytes
    )


def test_small_change_batch_uses_minimal_io_on_large_table(spark, tmp_path, output_dir):
    schema = "id bigint, op string, at int, word string"
    feed = ChangeFeed("id", ["word"], ["at"])
    initial_df = spark.range(200_000).selectExpr(
        "xxhash64(id) AS id", "md5(string(id)) AS word"
    )
    job = incremental_value_counts(
        initial_df, read_parquet_stream(spark, str(tmp_path), schema), feed, output_dir
    )
    min_max_keys = initial_df.selectExpr("min(id)", "max(id)").first()
    changes_df = table(spark, schema, [(key, "U", 1, "new") for key in min_max_keys])
    assert_minimal_batch_io(spark, output_dir, lambda: job.write(changes_df, "batch-0"))
    changed_counts = collect_dicts(job.table.read().where("start_freq <> end_freq"))
    assert sorted((row["start_freq"], row["end_freq"]) for row in changed_counts) == [
        (0, 2),
        (1, 0),
        (1, 0),
    ]


def test_single_reading_uses_minimal_io_on_large_status_table(
    spark, tmp_path, output_dir
):
    readings_df = read_parquet_stream(
        spark, str(tmp_path), "meter bigint, at date, arrival int, x double"
    )
    job = series_status(readings_df, "x", ["meter"], "at", "arrival", output_dir)

    def create_missing_readings(num_meters: int, day: int):
        df = spark.range(num_meters).selectExpr(
            "xxhash64(id) AS meter", f"timestamp_ntz'2024-01-0{day}' AS last_time"
        )
        return df.to(job.stream.schema)

    job.write(create_missing_readings(800_000, 1), "batch-0")
    assert_minimal_batch_io(
        spark, output_dir, lambda: job.write(create_missing_readings(1, 2), "batch-1")
    )
    assert dict(job.table.read().groupBy("missing_since").count().collect()) == {
        1: 799_999,
        2: 1,
    }


@pytest.mark.parametrize("keys", [["id"], []])
def test_directory_listings_and_live_commits_stay_bounded_across_batches_and_restart(
    spark, output_dir, monkeypatch, keys
):
    listing_calls = []
    original_find_paths = store.find_paths
    monkeypatch.setattr(
        store,
        "find_paths",
        lambda *args: listing_calls.append(args) or original_find_paths(*args),
    )
    log_table = stream_table(spark, output_dir, "log", keys)
    log_table.replace(spark.range(100, 50_000), "start")
    (base_commit_dir,) = log_table.folders()
    for batch_id in range(20):
        if batch_id == store.MOST_LIVE_COMMITS - 1:
            log_table.append(spark.range(-5, 0, numPartitions=1), f"batch-{batch_id}")
            log_table = stream_table(spark, output_dir, "log", keys)
        log_table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1), f"batch-{batch_id}"
        )
        assert (
            len(log_table.folders()) <= store.MOST_LIVE_COMMITS
            and log_table.folders()[0] == base_commit_dir
        )
    assert len(listing_calls) == 4
    low_id_rows = read_output(spark, output_dir, "log").where("id < 101").collect()
    assert sorted(row.id for row in low_id_rows) == [*range(20), 100]
    assert len(log_table.superseded()) == store.MOST_LIVE_COMMITS
