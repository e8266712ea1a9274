"""Tests that evaluate models on held-out data or on synthetic data with known structure."""

import datetime as dt
import math
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, pmod, when

from colscope.learning import mixture, models
from colscope.learning.anomalies import anomaly_scores
from colscope.learning.chained import chained_imputation
from colscope.learning.gaps import learn_imputation, learn_missingness
from colscope.learning.mixture import fit_lognormal_mixture
from colscope.learning.models import load_model
from colscope.learning.scales import order_levels
from colscope.learning.variable_types import (
    extract_column_features,
    learn_variable_types,
)
from colscope.plans.staging import ensure_checkpoint_dir
from colscope.queries import learned
from colscope.sources.store import read_output
from colscope.sources.tables import read_table
from tests.helpers import (
    assert_has,
    df_from_columns,
    collect_by_key,
    collect_dicts,
    table,
)

NAN, INF = math.nan, math.inf


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def responses(spark, data_dir):
    return read_table(spark, data_dir, "survey_responses")


def read_report(spark, output_dir) -> dict:
    return collect_dicts(read_output(spark, output_dir, "report"))[0]


def test_missingness_model_predicts_missing_income(
    spark, data_dir, responses, output_dir
):
    rows = collect_by_key(
        learned.learned_missingness(spark, data_dir, output_dir), "response_id"
    )
    train_data = np.array(
        [
            (row["probability"], row["is_missing"])
            for row in rows.values()
            if row["in_training"]
        ]
    )
    assert train_data[:, 0].mean() == pytest.approx(train_data[:, 1].mean(), abs=0.005)

    holdout_rows = [row for row in rows.values() if not row["in_training"]]
    missing, present = (
        [row["probability"] for row in holdout_rows if row["is_missing"] is flag]
        for flag in (True, False)
    )
    auc = (np.sign(np.subtract.outer(missing, present)).mean() + 1) / 2
    assert auc > 0.7
    assert_has(read_report(spark, output_dir), auc=auc, row_count=len(holdout_rows))
    predictors_by_rank = collect_by_key(
        read_output(spark, output_dir, "predictors"), "effect_rank"
    )
    assert {predictors_by_rank[rank]["column_name"] for rank in (1, 2)} == {
        "duration_s",
        "contact",
    }

    for row in collect_dicts(
        load_model(spark, output_dir).transform(responses.drop("income"))
    ):
        assert_has(rows[row["response_id"]], probability=row["probability"])


def test_learned_imputation_outperforms_median_baseline(
    spark, data_dir, responses, output_dir
):
    rows = collect_by_key(
        learned.learned_imputation(spark, data_dir, output_dir), "response_id"
    )
    incomes = dict(responses.select("response_id", "income").dropna().collect())
    for key, row in rows.items():
        assert math.isfinite(row["predicted_income"])
        assert row["was_missing"] == (key not in incomes)
        assert row["filled_income"] == incomes.get(key, row["predicted_income"])

    median = np.median(
        [income for key, income in incomes.items() if rows[key]["in_training"]]
    )
    holdout_keys = [key for key in incomes if not rows[key]["in_training"]]
    model_error = np.mean(
        [abs(incomes[key] - rows[key]["predicted_income"]) for key in holdout_keys]
    )
    median_error = np.mean([abs(incomes[key] - median) for key in holdout_keys])
    assert model_error < 0.55 * median_error
    assert_has(
        read_report(spark, output_dir),
        model_error=model_error,
        median_error=median_error,
    )
    rescored_row = (
        load_model(spark, output_dir).transform(responses.drop("income")).first()
    )
    assert_has(rows[rescored_row.response_id], predicted_income=rescored_row.prediction)


@pytest.mark.parametrize("trained", ["true", "false", "id = 0", "y IS NULL"])
def test_models_handle_edge_case_values_and_minimal_training_data(
    spark, output_dir, trained
):
    edge_cases = {
        "`a.x` double": [INF, -INF, NAN, -999.0, 1.0, 2.0],
        "word string": ["it's", "\\", "N/A", "${x}"],
    }
    targets = [3.0, -2.0, 0.0, INF, NAN, 8.0]
    df = df_from_columns(
        spark, {"id int": range(8), "y double": targets, "none int": [], **edge_cases}
    )
    predictors = ["a.x", "word", "none"]
    in_training = expr(trained)

    scored = collect_dicts(
        learn_missingness(df, "id", "y", predictors, in_training, output_dir)
    )
    assert len(scored) == 8
    assert all(
        (
            row["probability"] is None
            if trained == "false"
            else 0 <= row["probability"] <= 1
        )
        for row in scored
    )
    imputed = collect_dicts(
        learn_imputation(df, "y", predictors, in_training, output_dir)
    )
    has_model = any(row["in_training"] for row in imputed)
    assert all(
        math.isfinite(row["prediction"]) if has_model else row["prediction"] is None
        for row in imputed
    )


def test_type_classifier_generalizes_without_label_leakage(spark, data_dir, output_dir):
    columns_df, cells_df = (
        read_table(spark, data_dir, name) for name in ("sheet_columns", "sheet_cells")
    )
    predictions = collect_by_key(
        learned.learned_variable_type(spark, data_dir, output_dir), "column_id"
    )
    labelled_rows = collect_dicts(columns_df.dropna(subset="reviewed_type"))
    holdout_rows = [
        row for row in labelled_rows if not predictions[row["column_id"]]["in_training"]
    ]
    accuracy = np.mean(
        [
            predictions[row["column_id"]]["predicted_type"] == row["reviewed_type"]
            for row in holdout_rows
        ]
    )
    assert accuracy > 0.9
    assert_has(
        read_report(spark, output_dir), agreement=accuracy, row_count=len(holdout_rows)
    )

    rescored_df = load_model(spark, output_dir).transform(
        extract_column_features(columns_df, cells_df)
    )
    for row in collect_dicts(rescored_df.select("column_id", "predicted_type")):
        assert_has(predictions[row["column_id"]], **row)

    in_training = col("uploaded_on") < lit(dt.date(2024, 10, 1))
    relabelled_df = columns_df.withColumn(
        "reviewed_type", when(in_training, col("reviewed_type")).otherwise("nominal")
    )
    assert (
        collect_by_key(
            learn_variable_types(
                relabelled_df, cells_df, "reviewed_type", in_training, output_dir
            ),
            "column_id",
        )
        == predictions
    )


@pytest.mark.parametrize("labels", [["discrete"], ["temporal", "Nominal"], []])
def test_type_classifier_handles_one_or_no_labels(spark, output_dir, labels):
    columns_df = df_from_columns(
        spark,
        {
            "column_id bigint": range(3),
            "heading string": ["año"],
            "kind string": labels,
        },
    )
    cells_df = table(
        spark, "column_id bigint, cell string", [(0, "1"), (1, "?"), (9, "x")]
    )
    predictions = collect_dicts(
        learn_variable_types(columns_df, cells_df, "kind", lit(True), output_dir)
    )
    assert [row["predicted_type"] for row in predictions] == 3 * (labels[:1] or [None])


def test_mixture_components_match_reference_em_fit(spark):
    rng = np.random.default_rng(0)
    log_values = np.r_[rng.normal(1, 0.3, 3000), rng.normal(2.5, 0.6, 7000)]
    params = np.array([[0.5, 0.5], [1.0, 2.0], [1.0, 1.0]])
    for _ in range(500):
        weight, mean, stddev = params[:, :, None]
        responsibilities = (
            weight / stddev * np.exp(-((log_values - mean) ** 2) / (2 * stddev**2))
        )
        responsibilities /= responsibilities.sum(axis=0)
        mean = responsibilities @ log_values / responsibilities.sum(axis=1)
        variance = (responsibilities * (log_values - mean[:, None]) ** 2).sum(
            axis=1
        ) / responsibilities.sum(axis=1)
        params = np.array([responsibilities.mean(axis=1), mean, np.sqrt(variance)])

    components = collect_dicts(
        fit_lognormal_mixture(
            df_from_columns(
                spark, {"x double": [*np.exp(log_values), 0.0, -1.0, INF, NAN]}
            ),
            "x",
        )
    )
    assert [(row["component"], row["value_count"]) for row in components] == [
        (1, 10_000),
        (2, 10_000),
    ]
    for name, expected in zip(("weight", "log_mean", "log_stddev"), params):
        assert [row[name] for row in components] == pytest.approx(expected, rel=1e-3)


def test_mixture_applies_stddev_floor_to_repeated_values(spark):
    df = df_from_columns(
        spark,
        {"spiked int": [1] * 50 + list(range(20, 70)), "few int": list(range(1, 10))},
    )
    assert_has(
        collect_dicts(fit_lognormal_mixture(df, "spiked"))[0],
        weight=0.5,
        log_mean=0,
        log_stddev=0.1,
    )
    assert collect_dicts(fit_lognormal_mixture(df, "few")) == []


def test_chained_imputation_recovers_masked_values(responses):
    mask_buckets = {"age": 0, "born_on": 1, "q01": 2, "r01": 3}
    is_masked = {
        name: pmod(F.hash("response_id"), lit(6)) == bucket
        for name, bucket in mask_buckets.items()
    }
    masked_df = responses.withColumns(
        {name: when(~is_masked[name], col(name)) for name in mask_buckets}
    )
    result = chained_imputation(masked_df, masked_df.columns[1:], learned.CODE_COLUMNS)
    assert result.changes[-1] < 0.02 < result.changes[0]
    added_dtypes = [
        ("filled_columns", "array<string>"),
        ("guessed_columns", "array<string>"),
    ]
    assert result.table.dtypes == responses.dtypes + added_dtypes

    original, masked, imputed = (
        collect_by_key(df, "response_id") for df in (responses, masked_df, result.table)
    )
    for key, row in masked.items():
        missing_columns = [
            name
            for name, value in row.items()
            if (value is None or value != value) and "spare" not in name
        ]
        assert imputed[key]["filled_columns"] == missing_columns
        assert all(
            imputed[key][name] == value
            for name, value in row.items()
            if name not in missing_columns
        )
        assert all(
            imputed[key][name] is not None and imputed[key][name] == imputed[key][name]
            for name in missing_columns
        )

    def get_actual_and_imputed(name):
        keys = [
            key
            for key, row in masked.items()
            if row[name] is None and original[key][name] not in (None, -999)
        ]
        return np.array([original[key][name] for key in keys]), np.array(
            [imputed[key][name] for key in keys]
        )

    for name, max_error_ratio in {"age": 0.4, "q01": 0.85}.items():
        actual, predicted = get_actual_and_imputed(name)
        assert (
            np.abs(actual - predicted).mean()
            < max_error_ratio * np.abs(actual - np.median(actual)).mean()
        )
    actual, predicted = map(np.char.lower, get_actual_and_imputed("r01"))
    assert (actual == predicted).mean() > (actual == "medio").mean() + 0.15


def test_infers_natural_order_of_ordinal_levels(spark, data_dir):
    scales = {}
    for row in collect_dicts(
        learned.ordinal_level_order(spark, data_dir).orderBy("level_no")
    ):
        scales.setdefault(row["column_name"], []).append(row["level"])
        assert row["fit"] > 0.9
    assert scales["r02"] == ["malo", "regular", "bueno", "excelente"]
    assert scales["r05"] == ["baja", "media", "alta"]
    assert scales["r06"] == ["nunca", "a veces", "a menudo", "siempre"]
    assert scales["r07"] == ["bronce", "plata", "oro"]


def test_order_levels_handles_reversed_constant_and_missing_answers(spark):
    label_scores = {"cold": 1.0, " COLD": 1.0, "mild": 2.0, "hot": 3.0, "n/a": 9.0}
    rows = [
        (label, score, score, -score, 0.1, None)
        for label, score in label_scores.items()
    ]
    rows += [
        ("cold", INF, -999.0, NAN, 0.1, None),
        *((label, None, None, None, None, None) for label in "xy"),
    ]
    answers_df = table(
        spark,
        "word string, a double, b double, reversed double, same double, none double",
        rows,
    )
    levels = collect_by_key(
        order_levels(answers_df, ["word"], answers_df.columns[1:]), "level"
    )
    assert {level: row["level_no"] for level, row in levels.items()} == {
        "cold": 1,
        "x": 2,
        "y": 2,
        "mild": 4,
        "hot": 5,
    }


def test_multivariate_outliers_within_fences_score_highest(spark):
    rng = np.random.default_rng(4)
    heights = rng.uniform(100, 200, 1000)
    rows = [
        (
            row_id,
            height,
            height / 2 + rng.normal(0, 2),
            *(("adult", 1.0) if height > 150 else ("child", None)),
        )
        for row_id, height in enumerate(heights)
    ]
    anomalous_rows = [
        (-1, 190.0, 55.0, "adult", 1.0),
        (-2, 120.0, 60.0, "adult", None),
        (-3, 110.0, 55.0, "child", 1.0),
    ]
    people_df = table(
        spark,
        "id int, height double, weight double, stage string, wage double",
        rows + anomalous_rows,
    )
    scores = collect_dicts(
        anomaly_scores(people_df, ["id"], people_df.columns[1:]).orderBy(desc("score"))
    )
    assert {row["id"] for row in scores[:3]} == {-1, -2, -3}
    assert all(row["is_unusual"] and row["inside_fences"] for row in scores[:3])
    assert scores[0]["main_column"] in ("height", "weight")
    assert np.mean([row["score"] for row in scores]) == pytest.approx(1)


def test_chained_imputation_handles_high_cardinality_predictors_and_targets(spark):
    rng = np.random.default_rng(5)
    town_ids = rng.integers(60, size=6000)
    item_ids = rng.integers(500, size=6000)
    prices = rng.normal(size=500)
    original = {
        "town string": [f"town {level}" for level in town_ids],
        "district string": [f"district {level * 7 % 60}" for level in town_ids],
        "item string": [f"item {level}" for level in item_ids],
        "code bigint": (2**60 + item_ids * 3 % 500).tolist(),
        "price double": prices[item_ids].tolist(),
        "noise string": [f"noise {level}" for level in rng.integers(40, size=6000)],
    }
    masks = {column: rng.random(6000) < 0.02 for column in original}
    masked = {
        column: [
            None if is_masked else x
            for x, is_masked in zip(original[column], masks[column])
        ]
        for column in original
    }
    df = df_from_columns(spark, {"id int": range(6000), **masked})
    imputed = collect_by_key(
        chained_imputation(df, df.columns[1:], nominal=["code"]).table, "id"
    )

    def pair_actual_with_imputed(column):
        return [
            (original[column][key], imputed[key][column.split()[0]])
            for key in np.flatnonzero(masks[column])
        ]

    for column in list(original)[:4]:
        assert (
            np.mean(
                [
                    actual == predicted
                    for actual, predicted in pair_actual_with_imputed(column)
                ]
            )
            > 0.95
        )
    assert (
        np.median(
            [
                abs(actual - predicted)
                for actual, predicted in pair_actual_with_imputed("price double")
            ]
        )
        < 0.02
    )
    assert {
        predicted for _, predicted in pair_actual_with_imputed("code bigint")
    } <= set(original["code bigint"])
    assert all(
        "noise" in imputed[key]["guessed_columns"]
        for key in np.flatnonzero(masks["noise string"])
    )
    assert sum("town" in row["guessed_columns"] for row in imputed.values()) < 8


def test_chained_imputation_uses_all_predictors_and_extrapolates(spark):
    features = np.random.default_rng(6).uniform(-1, 1, (3000, 48))
    features[0] = 1
    totals = features.sum(axis=1)
    columns = {f"part{i} double": features[:, i] for i in range(48)}
    df = df_from_columns(
        spark,
        {
            "id int": range(3000),
            "total double": [*[None] * 300, *totals[300:]],
            **columns,
        },
    )
    imputed = np.array(
        chained_imputation(df, df.columns[1:])
        .table.orderBy("id")
        .select("total")
        .head(300)
    ).ravel()
    assert np.sqrt(np.mean((imputed - totals[:300]) ** 2)) < 0.05 * totals.std()
    assert imputed[0] == pytest.approx(48, rel=0.02)


def test_learned_imputation_is_not_clipped_to_outlier_fences(spark, output_dir):
    df = spark.range(2000).selectExpr("id", "if(id % 50 = 0, 'owner', 'staff') AS role")
    df = df.selectExpr(
        "*", "if(id = 0, NULL, if(role = 'owner', 500D, 10D) + id % 7) AS pay"
    )
    imputed_df = learn_imputation(df, "pay", ["role"], lit(True), output_dir)
    assert imputed_df.where("id = 0").first().pay == pytest.approx(503, rel=0.05)


def test_fitting_raises_on_non_convergence(spark, output_dir, monkeypatch):
    df = spark.range(200).selectExpr(
        "id", "id + 1.5D AS x", "if(id < 50 OR id % 9 = 0, NULL, 2D * id) AS y"
    )
    monkeypatch.setitem(models.FIT_OPTIONS, "maxIter", 1)
    monkeypatch.setattr(mixture, "MOST_STEPS", 1)
    with pytest.raises(RuntimeError, match="still moved"):
        chained_imputation(df, ["x", "y"], max_sweeps=1)
    with pytest.raises(RuntimeError, match="did not settle"):
        learn_missingness(df, "id", "y", ["x"], lit(True), output_dir)
    with pytest.raises(RuntimeError, match="did not settle"):
        fit_lognormal_mixture(df, "x")


def test_column_features_include_all_tokens(spark):
    columns_df = table(spark, "column_id bigint, heading string", [(1, None)])
    cells_df = table(
        spark,
        "column_id bigint, cell string",
        [(1, "w" * length) for length in range(1, 13)],
    )
    assert len(extract_column_features(columns_df, cells_df).first().tokens) == 12


def test_inconsistent_level_pairs_score_highest_at_any_cardinality(spark):
    rng = np.random.default_rng(7)
    samples = zip(
        rng.integers(60, size=6000), rng.integers(500, size=6000), rng.normal(size=6000)
    )
    rows = [
        (row_id, f"a{ab_level}", f"b{ab_level}", f"c{cd_level}", cd_level, x)
        for row_id, (ab_level, cd_level, x) in enumerate(samples)
    ]
    rows += [
        (-1, "a1", "b2", "c3", 3, 0.0),
        (-2, "a1", "b1", "c3", 4, 0.0),
        (-3, "a1", "b1", "c3", None, 0.0),
    ]
    df = table(spark, "id int, a string, b string, c string, d int, x double", rows)
    scores = collect_dicts(
        anomaly_scores(df, ["id"], df.columns[1:], nominal=["d"]).orderBy(desc("score"))
    )
    assert {row["id"] for row in scores[:3]} == {-1, -2, -3}
    assert all(
        row["main_column"] in {-1: "ab", -2: "cd", -3: "d"}[row["id"]]
        for row in scores[:3]
    )


def test_survey_responses_are_imputed_with_observed_codes(
    spark, data_dir, responses, output_dir
):
    original = collect_by_key(responses, "response_id")
    imputed = collect_dicts(learned.chained_imputation(spark, data_dir, output_dir))
    assert sorted(row["response_id"] for row in imputed) == sorted(original)
    for name in ("voucher", "postcode", "remark"):
        filled_rows = [
            row for row in imputed if original[row["response_id"]][name] is None
        ]
        assert filled_rows and {row[name] for row in filled_rows} <= {
            row[name] for row in original.values()
        } - {None}
        assert len({row[name] for row in filled_rows}) > 1 or all(
            name in row["guessed_columns"] for row in filled_rows
        )
    assert not any("r01" in row["guessed_columns"] for row in imputed)


def test_survey_responses_are_scored_on_every_column(spark, data_dir, responses):
    scores = collect_by_key(
        learned.multivariate_outlier_scores(spark, data_dir), "response_id"
    ).values()
    assert len(scores) == responses.count()
    assert (
        np.mean([row["score"] for row in scores]) == pytest.approx(1)
        and min(row["score"] for row in scores) > 0
    )
    assert (
        0
        < sum(row["is_unusual"] and row["inside_fences"] for row in scores)
        < len(scores) / 10
    )
    assert {"remark", "income", "occupation"} <= {row["main_column"] for row in scores}


def test_order_levels_merges_equivalent_unicode_forms(spark):
    answers_df = table(
        spark,
        "word string, a double",
        [("p\u00e9simo", 1.0), ("Pe\u0301simo", 2.0), ("bueno", 5.0)],
    )
    levels = collect_by_key(order_levels(answers_df, ["word"], ["a"]), "level")
    assert {level: row["level_no"] for level, row in levels.items()} == {
        "pésimo": 1,
        "bueno": 2,
    }


def test_chained_imputation_checkpoints_have_bounded_feature_width(spark):
    numeric_exprs = [
        f"if(id % 23 = {i}, NULL, id % 4 + sin(id * {i + 1})) AS x{i}" for i in range(3)
    ]
    df = spark.range(400).selectExpr(
        *numeric_exprs,
        *(f"string(id % {4 * size}) AS group{size}" for size in (1, 2, 3)),
    )
    checkpoint_dir = Path(ensure_checkpoint_dir(spark))
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    assert chained_imputation(df, df.columns).table.dropna().count() == 400
    checkpoint_parts = map(
        pq.read_table, set(checkpoint_dir.rglob("*.parquet")) - existing_files
    )
    widths = {
        len(vector)
        for part in checkpoint_parts
        if "_features" in part.column_names
        for vector in part["_features"]
    }
    assert max(widths) <= 2 * len(numeric_exprs)
