"""Dashboard views and performance monitoring for published predictions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import outcomes, published
from wickline.operators.bars import read_bars
from wickline.sources.quotes import read_quotes
from wickline.sources.records import read_records
from wickline.sources.tables import WATCHLIST


def _settled(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    predictions_df = outcomes.get_current_predictions(
        read_records(spark, data_dir), *fields
    )
    return outcomes.join_outcomes(predictions_df, read_bars(spark, data_dir, ["close"]))


def dashboard_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest prediction and live quote, formatted for the dashboard."""
    quotes_df = read_quotes(spark, data_dir)
    return published.build_dashboard(
        read_records(spark, data_dir), quotes_df, WATCHLIST.read(spark, data_dir)
    )


def quotes_with_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each live quote to the active prediction and compute the price change since that prediction."""
    quotes_df = read_quotes(spark, data_dir)
    return published.join_predictions_as_of(
        quotes_df, read_records(spark, data_dir), WATCHLIST.read(spark, data_dir)
    )


def record_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each record's direction, confidence and accuracy against its own probability and fold scores."""
    return published.check_consistency(read_records(spark, data_dir))


def refresh_gaps(spark: SparkSession, data_dir: str, *, as_of: datetime) -> DataFrame:
    """Find gaps in each symbol's hourly refresh, and predictions that are stale at `as_of`."""
    return published.find_reporting_gaps(read_records(spark, data_dir), as_of)


def prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each published prediction to the actual outcome of the next exchange bar."""
    return _settled(spark, data_dir, "probability_up")


def accuracy_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, rolling seven-day and cumulative prediction accuracy per symbol."""
    return outcomes.compute_daily_accuracy(_settled(spark, data_dir))


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the calibration of published probabilities by model type and probability bin."""
    return outcomes.compute_calibration(
        _settled(spark, data_dir, "probability_up", "model_type")
    )


def coin_flip_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a sign test of each symbol's predictions against chance, and compare realised with reported accuracy."""
    predictions_df = outcomes.get_current_predictions(
        read_records(spark, data_dir), "walk_forward_accuracy"
    )
    return outcomes.run_sign_test(predictions_df, read_bars(spark, data_dir, ["close"]))


def returns_after_fees(
    spark: SparkSession, data_dir: str, *, fee: float = 0.001
) -> DataFrame:
    """Backtest each symbol's predictions and report returns net of trading fees."""
    predictions_df = outcomes.get_current_predictions(read_records(spark, data_dir))
    return outcomes.backtest_with_fees(
        predictions_df, read_bars(spark, data_dir, ["close"]), fee
    )
