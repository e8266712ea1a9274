"""Tests for query plans that mitigate data skew, checked against brute-force results."""

import datetime as dt
import math
import random
import sys
from collections import Counter
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

import colscope
from colscope.operators.categories import ordinal_evidence
from colscope.operators.frequencies import compute_frequencies, unaggregated_frequencies
from colscope.operators.profile import brief_profile
from colscope.operators.selection import select_quartiles
from colscope.plans.joins import join_group_stats
from colscope.plans.ordered import top_n_per_group, running_totals
from colscope.plans.settings import BROADCAST_ROWS_KEY, SLICE_ROWS_KEY, session_options
from colscope.plans.staging import new_scratch_path, ensure_checkpoint_dir, stage
from colscope.queries.values import top_value_by_buyer
from tests.helpers import (
    LARGE_TABLE_CONF,
    assert_has,
    df_from_columns,
    final_plan,
    collect_by_key,
    collect_dicts,
    shuffle_row_counts,
    table,
)

chance = random.Random(7)
DISTRIBUTIONS = {
    "even": [chance.uniform(-5, 5) for _ in range(600)],
    "large_offset": [1e15 + i for i in range(600)],
    "far_clusters": [centre + i * 1e-6 for centre in (-999.0, 1e9) for i in range(300)],
    "all_magnitudes": [10.0 ** chance.uniform(-300, 300) for _ in range(600)],
    "extremes": [
        -math.inf,
        -sys.float_info.max,
        0.0,
        5e-324,
        math.inf,
        *(1 + i * 1e-9 for i in range(300)),
    ],
    None: [1.0, 2.0],
}


@pytest.fixture(scope="module")
def weighted(spark):
    rows = [
        (name, value, chance.randint(0, 3))
        for name, values in DISTRIBUTIONS.items()
        for value in set(values)
    ]
    return rows, stage(table(spark, "name string, value double, weight bigint", rows))


def test_running_totals_match_sorted_cumulative_sum(spark, weighted):
    rows, staged = weighted
    with session_options(spark, LARGE_TABLE_CONF):
        totals = collect_by_key(
            running_totals(staged.table, staged.size, ["name"], "value", ["weight"]),
            "name",
            "value",
        )
    assert len(totals) == len(rows)
    for name in DISTRIBUTIONS:
        values, weights = zip(*sorted(row[1:] for row in rows if row[0] == name))
        for value, previous, weight_before in zip(
            values, (None, *values), accumulate(weights, initial=0)
        ):
            row = totals[name, value]
            assert (row["previous"], row["weight_before"], row["weight_total"]) == (
                previous,
                weight_before,
                sum(weights),
            )


def test_running_totals_spread_skewed_group_across_partitions(spark):
    start = lit(dt.date(2024, 1, 1)).cast("timestamp_ntz")
    event_time = start + expr("INTERVAL '1' SECOND") * col("id")
    skewed = stage(
        spark.range(20_000).select(lit(1).alias("meter"), event_time.alias("moment"))
    )
    with session_options(
        spark,
        {
            SLICE_ROWS_KEY: "500",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        totals_df = running_totals(
            skewed.table, skewed.size, ["meter"], "moment"
        ).withColumn("task", spark_partition_id())
        partition_counts = [
            row["rows"]
            for row in collect_dicts(
                totals_df.groupBy("task").agg(F.count("previous").alias("rows"))
            )
        ]
    assert sum(partition_counts) == skewed.size - 1
    assert max(partition_counts) < skewed.size / 6


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.lists(st.floats(-1e6, 1e6) | st.integers(0, 3).map(float), min_size=1),
        min_size=8,
        max_size=20,
    )
)
def test_percentiles_match_numpy(spark, groups):
    df = table(
        spark,
        "grp int, x double",
        ((group_id, x) for group_id, group in enumerate(groups) for x in group),
    )
    with session_options(spark, {SLICE_ROWS_KEY: "4"}):
        percentile_rows = collect_by_key(
            colscope.percentiles(df, ["x"], by=["grp"]), "grp", "percent"
        )
    for group_id, group in enumerate(groups):
        actual = [percentile_rows[group_id, percent]["value"] for percent in range(101)]
        assert actual == sorted(actual)
        assert actual == pytest.approx(
            np.percentile(group, range(101)), rel=1e-9, abs=1e-6
        )


def test_select_quartiles_matches_numpy(spark):
    columns = [
        *DISTRIBUTIONS.values(),
        [1.0, 1.0, math.nextafter(1, 2), 5e-324, 1e-323],
        [],
    ]
    df = df_from_columns(
        spark, {f"c{i} double": values for i, values in enumerate(columns)}
    )
    with session_options(spark, LARGE_TABLE_CONF):
        quartiles = select_quartiles(unaggregated_frequencies(df, df.schema.fields))
    assert len(quartiles) == len(columns) - 1
    for column_no, values in enumerate(columns[:-1], 1):
        assert quartiles[column_no] == (
            len(values),
            min(values),
            *np.quantile(values, [0.25, 0.5, 0.75]),
            max(values),
        )


def measure_shuffle_bytes(spark, action) -> int:
    """Return the number of shuffle bytes written while ``action`` runs."""

    def get_total_shuffle_bytes() -> int:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorList(True).head().totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


@pytest.mark.parametrize(
    "operator",
    [colscope.profile, colscope.column_counts, brief_profile, ordinal_evidence],
)
def test_counting_does_not_shuffle_long_strings(spark, operator):
    noise_expr = "array_join(transform(sequence(1, 300), step -> md5(string(1000 * id + step))), ' ')"
    df = spark.range(400).selectExpr(f"concat({noise_expr}, ' high') AS text")
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: operator(df).collect())
        < 400 * 10_000 / 20
    )


def test_numeric_profile_shuffles_counts_not_values(spark):
    unique_df = spark.range(400_000).selectExpr("xxhash64(id) AS x")
    assert (
        measure_shuffle_bytes(
            spark, lambda: colscope.numeric_profile(unique_df).collect()
        )
        < 400_000 * 8 / 4
    )


def test_profile_is_independent_of_partitioning_and_slice_size(spark):
    df = spark.range(3000).selectExpr(
        "exp(id % 977 / 100) AS x", "-exp(id % 977 / 100) AS negated"
    )
    expected = collect_by_key(colscope.profile(df.coalesce(1)), "column_name")
    with session_options(spark, {SLICE_ROWS_KEY: "20", BROADCAST_ROWS_KEY: "1"}):
        actual = collect_by_key(colscope.profile(df.repartition(11)), "column_name")
    assert_has(actual["x"], **expected["x"])
    assert_has(
        actual["negated"], skewness=-expected["x"]["skewness"], q1=-expected["x"]["q3"]
    )


def test_result_survives_loss_of_shuffle_output_and_cache(spark):
    with session_options(spark, LARGE_TABLE_CONF):
        summary_df = colscope.numeric_summary(spark.range(1001).repartition(4), "id")
    expected = summary_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert summary_df.collect() == expected and expected[0].median == 500


def test_profile_scans_input_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    source_df = spark.range(500).selectExpr(
        "id", "id / 7 AS x", "string(id % 3) AS word"
    )
    colscope.profile(source_df.mapInArrow(count_rows, source_df.schema)).collect()
    assert rows_read.value == 500


def test_plan_prunes_columns_and_avoids_python_udfs(spark, data_root):
    purchases_df = spark.read.parquet(
        str(data_root / "sf0.001" / "purchases.parquet")
    ).where("cantidad > 3")
    plan = final_plan(
        compute_frequencies(
            purchases_df,
            [purchases_df.schema["precio"], purchases_df.schema["cantidad"]],
        ).table
    )
    assert "ReadSchema: struct<precio:double,cantidad:bigint>" in plan
    assert "GreaterThan(cantidad,3)" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    combined_plan = plan + final_plan(colscope.profile(purchases_df))
    assert not any(
        node in combined_plan
        for node in ("Python", "Cartesian", "NestedLoop", "SinglePartition")
    )


def test_group_stats_are_broadcast_only_within_row_threshold(spark):
    df = spark.range(5000).selectExpr("id % 1000 AS grp")
    stats_df = spark.range(1000).selectExpr("id AS grp", "id")
    assert "BroadcastHashJoin" in final_plan(join_group_stats(df, stats_df, ["grp"]))
    with session_options(spark, {BROADCAST_ROWS_KEY: "999"}):
        assert "Broadcast" not in final_plan(join_group_stats(df, stats_df, ["grp"]))


def test_group_stats_are_not_broadcast_above_text_size_threshold(spark, monkeypatch):
    df = spark.range(5000)
    stats_df = spark.range(2000).selectExpr("id", "struct(repeat('x', 100)) AS fill")
    assert "BroadcastHashJoin" in final_plan(
        join_group_stats(df, stats_df, ["id"], at_most=2000)
    )
    monkeypatch.setattr("colscope.plans.joins.BROADCAST_TEXT_BYTES", 100_000)
    assert "Broadcast" not in final_plan(
        join_group_stats(df, stats_df, ["id"], at_most=2000)
    )


def test_shuffle_join_spreads_hot_key_across_partitions(spark):
    df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, NULL, int(id % 1000 + 1)) AS grp"
    )
    stats_df = spark.range(1001).selectExpr("nullif(id, 0) AS grp", "id AS figure")
    with session_options(
        spark, {**LARGE_TABLE_CONF, "spark.sql.adaptive.enabled": "false"}
    ):
        joined = collect_dicts(
            join_group_stats(df, stats_df, ["grp"]).withColumn(
                "task", spark_partition_id()
            )
        )
    assert len(joined) == 30_000
    assert all(row["figure"] == (row["grp"] or 0) for row in joined)
    assert max(Counter(row["task"] for row in joined).values()) < len(joined) / 8


@pytest.mark.parametrize("count", [3, 1200])
def test_top_n_per_group_applies_partial_limit_before_final_ranking(spark, count):
    df = spark.range(6000).selectExpr("id", "id % 2 AS grp")
    top_df = top_n_per_group(df, ["grp"], [-col("id")], count, "rank")
    assert sorted(row["id"] for row in collect_dicts(top_df)) == list(
        range(6000 - 2 * count, 6000)
    )
    plan = final_plan(top_df)
    assert "Partial" in plan or plan.count("Window ") == 2


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark, "job").startswith(checkpoint_dir)
    assert all(
        checkpoint_dir in path
        for path in stage(spark.range(5), columnar=True).table.inputFiles()
    )
    staged = stage(spark.range(5))
    assert (staged.size, staged.measure(F.sum("id"))) == (5, 10)
    assert any(Path(checkpoint_dir).glob("*/rdd-*/part-*"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(fake_spark)


def test_session_options_are_restored_on_exit(spark):
    with session_options(
        spark, {SLICE_ROWS_KEY: "1", "spark.sql.shuffle.partitions": "2"}
    ):
        assert spark.conf.get(SLICE_ROWS_KEY) == "1"
    assert (
        spark.conf.get(SLICE_ROWS_KEY, None),
        spark.conf.get("spark.sql.shuffle.partitions"),
    ) == (None, "8")


def test_session_option_stays_set_until_last_overlapping_context_exits(spark):
    first, second = (session_options(spark, {SLICE_ROWS_KEY: "1"}) for _ in range(2))
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(SLICE_ROWS_KEY) == "1"
    assert spark.conf.get(SLICE_ROWS_KEY, None) is None


def test_compute_frequencies_uses_whole_stage_codegen(spark):
    df = spark.range(9).selectExpr("id", "repeat(string(id % 3), 300) AS note")
    counts_df = compute_frequencies(df, df.schema.fields, tokens=True).table
    plan_nodes = (
        final_plan(counts_df)
        .split("partial_sum")[1]
        .split("Generate")[0]
        .splitlines()[1:]
    )
    assert plan_nodes and all("*(" in node for node in plan_nodes)
    assert [
        (len(row.text), row.freq)
        for row in counts_df.where("text IS NOT NULL").collect()
    ] == [(257, 3)] * 3


def test_top_value_by_buyer_shuffles_small_groups_once_and_preaggregates_hot_key(
    spark, tmp_path
):
    columns = (
        "id AS purchase_id",
        "if(id % 5 = 0, -1, id DIV 5) AS buyer_id",
        "string(id % 3) AS categoria",
    )
    spark.range(5000, numPartitions=2).selectExpr(*columns).write.parquet(
        str(tmp_path / "purchases.parquet")
    )
    baseline_df = top_value_by_buyer(spark, str(tmp_path))
    assert shuffle_row_counts(baseline_df) == [5000]
    plan = final_plan(baseline_df)
    assert plan.count("Sort [") == 2 and "HashAggregate" not in plan
    with session_options(spark, LARGE_TABLE_CONF):
        skew_aware_df = top_value_by_buyer(spark, str(tmp_path))
    *hot_key_row_counts, small_group_row_count = sorted(
        shuffle_row_counts(skew_aware_df)
    )
    assert small_group_row_count == 4000 and max(hot_key_row_counts) <= 6
    assert collect_by_key(skew_aware_df, "buyer_id") == collect_by_key(
        baseline_df, "buyer_id"
    )


@pytest.mark.parametrize(
    ("columns", "by", "order_by"),
    [
        (["word"], ["shop"], "id"),
        (["word", "place"], ["shop"], None),
        (["word"], ["shop", "a.b"], "id"),
    ],
)
def test_small_groups_plan_matches_default_plan_on_edge_cases(
    spark, columns, by, order_by
):
    choice = random.Random(8).choice
    words = [None, "", " ", "a", "A", "high"]
    shops = [None, None, None, None, 0, 0, 0, 0, *range(1, 30)]
    rows = [
        (
            choice([None, *range(9)]),
            choice(shops),
            choice([None, 0.0, -0.0, math.nan]),
            choice(words),
            choice(words),
        )
        for _ in range(400)
    ]
    rows += [*rows[:100], (1, 99, None, None, None)]
    df = table(spark, "id int, shop int, `a.b` double, word string, place string", rows)
    with session_options(spark, LARGE_TABLE_CONF):
        actual_df = colscope.categorical_profile(
            df, columns, by, order_by, small_groups=True
        )
    expected_df = colscope.categorical_profile(df, columns, by, order_by)
    assert sorted(map(repr, collect_dicts(actual_df))) == sorted(
        map(repr, collect_dicts(expected_df))
    )
    assert (
        collect_dicts(
            colscope.categorical_profile(
                df.limit(0), columns, by, order_by, small_groups=True
            )
        )
        == []
    )
