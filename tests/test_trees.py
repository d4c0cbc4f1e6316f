"""Tests for the boosted-tree queries: holdout accuracy, per-symbol isolation and published prediction records."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests import brute_force, made_up
from tests.support import roc_auc, assert_same_rows, to_sorted_pandas, run_sql, sample
from wickline import jobs, plans
from wickline.models.pooled import TreeModelStore
from wickline.operators import folds
from wickline.operators.features import FEATURES, read_features
from wickline.plain_sql import load_statement
from wickline.sources.records import RECORD_SCHEMA
from wickline.sources.tables import CANDLE_FEED, CHART_PAYLOADS, WATCHLIST


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    """Write a candle feed with a flat series and two series, long and short, with strong return reversal."""
    feed = made_up.bars(
        "zigzag", made_up.random_walk(900, 1, reversal=0.8)
    ) + made_up.bars("flat", [1.0] * 600, 1000)
    feed += made_up.bars("small", made_up.random_walk(180, 2, reversal=0.8), 2000)
    return made_up.write_source_rows(
        tmp_path_factory.mktemp("market"), CANDLE_FEED, feed
    )


def expected_symbol_summaries(features: pd.DataFrame) -> list[list]:
    """Return the symbol, row count, latest open time and latest close for each symbol with both label classes."""
    return [
        [symbol, len(group), group.open_time.iloc[-1], group.close.iloc[-1]]
        for symbol, group in features.groupby("symbol")
        if group.target_up.nunique() == 2
    ]


def actual_symbol_summaries(result: pd.DataFrame) -> list[list]:
    return (
        result[["symbol", "rows_used", "latest_candle_time", "latest_close_price"]]
        .to_numpy()
        .tolist()
    )


def test_pooled_trees_meet_auc_threshold_and_saved_model_reproduces_scores(
    spark, tmp_path
):
    scores = jobs.pooled_tree_scores(spark, sample("sf0.01"), str(tmp_path)).toArrow()
    assert roc_auc(to_sorted_pandas(scores)) >= 0.59
    assert_same_rows(
        jobs.pooled_tree_scores(spark, sample("sf0.01"), str(tmp_path), train=False),
        scores,
        tolerance=0,
    )


def test_scoring_raises_without_saved_model(spark, market, tmp_path):
    with pytest.raises(FileNotFoundError):
        TreeModelStore(spark, str(tmp_path)).score(read_features(spark, market))


def make_noisy_features(spark, n_rows, n_models):
    """Generate random features with a label correlated with the first feature."""
    features_expr = f"array({', '.join(f'randn({seed})' for seed in range(len(FEATURES)))}) AS features"
    df = spark.range(0, n_rows, 1, 2).selectExpr(
        f"id % {n_models} AS model", "id AS row", features_expr
    )
    return df.selectExpr(
        "*", "row AS id", "int(features[0] + randn(99) > 0) AS target_up"
    ).localCheckpoint()


def test_feature_importance_ranks_predictive_feature_first(spark, market):
    result = to_sorted_pandas(
        plans.tree_feature_importance(spark, market), "importance_rank"
    )
    assert set(result.symbol) == {"zigzag", "small"}
    ranking = result[result.symbol == "zigzag"]
    assert ranking.importance_rank.tolist() == list(range(1, 29))
    assert (
        sorted(ranking.feature) == sorted(FEATURES)
        and ranking.feature.iloc[0] == "ret_1"
    )
    assert (
        ranking.importance.is_monotonic_decreasing
        and ranking.importance.sum() == pytest.approx(1)
    )


def test_placeholder_label_biases_predictions_downward(spark):
    result = to_sorted_pandas(plans.last_label_bias(spark, sample("sf0.01")))
    assert sorted(result.symbol) == [
        row[0]
        for row in expected_symbol_summaries(brute_force.feature_rows(sample("sf0.01")))
    ]
    assert result["shift"].mean() < -0.02
    assert result.changes_call.equals(
        (result.probability_with >= 0.5) != (result.probability_without >= 0.5)
    )


def test_direction_report_matches_reference_on_sample_data(spark, tmp_path):
    data_dir = sample("sf0.01")
    result = to_sorted_pandas(
        jobs.direction_report(spark, data_dir, str(tmp_path)), "symbol"
    )
    features = brute_force.feature_rows(data_dir, "feature_table_on_candle_export")
    assert actual_symbol_summaries(result) == [
        [*row[:2], row[2].isoformat(), row[3]]
        for row in expected_symbol_summaries(features)
    ]

    history_choices = to_sorted_pandas(
        run_sql(load_statement("history_choice"), data_dir)
    ).set_index("symbol")
    assert result.interval.tolist() == [
        f"{minutes:.0f}m" for minutes in history_choices.interval_minutes[result.symbol]
    ]
    accuracy = (
        brute_force.walk_forward(features)
        .groupby(["symbol", "fold"])
        .hit.mean()
        .groupby("symbol")
        .mean()
    )
    np.testing.assert_allclose(
        result.walk_forward_accuracy,
        result.symbol.map(accuracy).fillna(0.5),
        atol=5.01e-5,
    )
    np.testing.assert_allclose(
        result.confidence_pct, 200 * (result.probability_up - 0.5).abs(), atol=0.0151
    )
    assert result.prediction.tolist() == [
        "up" if p >= 0.5 else "down" for p in result.probability_up
    ]

    lines = [
        line
        for file in Path(tmp_path, "predictions").glob("*.json")
        for line in file.read_text().splitlines()
    ]
    assert [list(json.loads(line)) for line in lines] == [list(RECORD_SCHEMA)] * len(
        result
    )
    rejected = to_sorted_pandas(spark.read.parquet(f"{tmp_path}/rejected"))
    assert sorted([*result.symbol, *rejected.symbol]) == sorted(history_choices.index)


def test_direction_report_is_independent_of_other_symbols(spark, tmp_path):
    made_up.write_source_rows(tmp_path, WATCHLIST)
    data_dir = made_up.write_source_rows(
        tmp_path,
        CHART_PAYLOADS,
        [made_up.make_payload(0, "A", 30, made_up.random_walk(300, 1))],
    )
    single_symbol_report = jobs.direction_report(spark, data_dir).toArrow()
    other_prices = {f"B{seed}": made_up.random_walk(200, seed) for seed in range(8)}
    other_prices |= {"flat": [1] * 99, "short": [1], "zero": [0] * 99}
    made_up.write_source_rows(
        tmp_path,
        CHART_PAYLOADS,
        [
            made_up.make_payload(n, s, 30, other_prices[s])
            for n, s in enumerate(other_prices, 1)
        ],
    )
    multi_symbol_report = jobs.direction_report(spark, data_dir, str(tmp_path / "out"))
    assert_same_rows(
        multi_symbol_report.where("symbol = 'A'"), single_symbol_report, tolerance=0
    )
    rejection_reasons = dict(spark.read.parquet(f"{tmp_path}/out/rejected").collect())
    assert rejection_reasons == {
        "flat": "one_label",
        "short": "too_short",
        "zero": "no_feature_rows",
    }


def test_fallback_trees_have_lower_training_log_loss_than_base_rate(spark):
    result = to_sorted_pandas(
        jobs.fallback_tree_direction(spark, sample("sf0.01")), "symbol"
    )
    features = brute_force.feature_rows(
        sample("sf0.01"), "feature_table_on_recent_candles"
    )
    assert actual_symbol_summaries(result) == expected_symbol_summaries(features)
    base_rate = result.up_share
    assert (
        result.train_log_loss
        < -base_rate * np.log(base_rate) - (1 - base_rate) * np.log(1 - base_rate)
    ).all()
