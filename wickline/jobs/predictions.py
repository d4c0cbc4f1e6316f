"""Training jobs that publish predictions or save models."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wickline.functions import display
from wickline.functions.columns import summarise
from wickline.jobs.exports import candle_files
from wickline.jobs.rejections import write_rejected_symbols
from wickline.models import logistic, serving, trees
from wickline.models.boosting import FALLBACK, PRIMARY
from wickline.models.pooled import TreeModelStore
from wickline.models.report import PUBLISHED_RECORD_SCHEMA, build_run_reports
from wickline.operators import bars, folds, ladder
from wickline.operators.features import (
    FEATURE_INPUTS,
    MODEL_ROW_SCHEMA,
    compute_features,
    read_features,
)
from wickline.operators.folds import WalkForward
from wickline.runtime import checkpoint, resolve_output_dir
from wickline.sources.settings import SettingsOverrides, read_settings
from wickline.sources.tables import CANDLE_FEED
from wickline.stores.backfill import BackfillStore
from wickline.stores.export import publish

logger = logging.getLogger(__name__)


def direction_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    loose_files: bool = False,
    overrides: SettingsOverrides = SettingsOverrides(),
    scheme: WalkForward = WalkForward(),
    small_trees: bool = False,
    train_on_last: bool = True,
    strict: bool = False,
) -> DataFrame:
    """Run the candle, feature and validation stages on raw responses to produce one prediction per symbol.

    Writes one JSON record per symbol to `predictions`. Excluded symbols go to `rejected` with a reason.
    """
    histories = ladder.build_run_histories(
        ladder.read_latest_runs(spark, data_dir, overrides, loose_files)
    )
    reports = build_run_reports(
        histories, FALLBACK if small_trees else PRIMARY, train_on_last, scheme
    )
    return _publish_reports(reports, resolve_output_dir(spark, output_dir), strict)


def saved_responses_to_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    overrides: SettingsOverrides = SettingsOverrides(),
    scheme: WalkForward = WalkForward(),
) -> DataFrame:
    """Go from a folder of saved responses, `<symbol>_<lookback days>.json`, to candles and predictions.

    Needs no watchlist. Writes `candles` as CSV, one JSON record per symbol to `predictions`, and the other symbols
    with their reason to `rejected`. Returns the records, each with its symbol's `n_candles`.
    """
    output_path = resolve_output_dir(spark, output_dir)
    histories = ladder.build_run_histories(
        ladder.read_latest_runs(spark, data_dir, overrides, loose_files=True)
    )
    candles = candle_files(spark, output_path).replace(histories.candles.sorted_rows())
    records = _publish_reports(build_run_reports(histories, scheme=scheme), output_path)
    return records.join(summarise(candles, ["symbol"], n_candles="count(*)"), "symbol")


def _publish_reports(
    reports: DataFrame, output_path: str, strict: bool = False
) -> DataFrame:
    reports = checkpoint(reports)
    write_rejected_symbols(
        reports.where("status != 'ok'").selectExpr("symbol", "status AS reason"),
        output_path,
        strict,
    )
    return publish(
        reports.where("status = 'ok'").select(*PUBLISHED_RECORD_SCHEMA),
        f"{output_path}/predictions",
        "json",
    )


def fallback_tree_direction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    train_on_last: bool = True,
) -> DataFrame:
    """Predict the next bar's direction for each exchange series with the smaller, unweighted tree model.

    Writes `predictions`. Excluded symbols go to `rejected` with a reason.
    """
    output_path = resolve_output_dir(spark, output_dir)
    feed = CANDLE_FEED.read(spark, data_dir)
    recent = bars.select_recent_bars(
        bars.build_bar_series(feed, FEATURE_INPUTS), read_settings(spark, data_dir)
    )
    scored = trees.score_newest(compute_features(recent), FALLBACK, train_on_last)
    bar_counts = (
        feed.select("symbol")
        .distinct()
        .join(recent.summarise(n_bars="count(*)"), "symbol", "left")
    )
    symbols = checkpoint(bar_counts.join(scored, "symbol", "left"))
    reason = """CASE
        WHEN n_bars IS NULL THEN 'too_short'
        WHEN rows_used IS NULL THEN 'no_feature_rows'
        ELSE 'one_label' END"""
    write_rejected_symbols(
        symbols.where("probability_up IS NULL").selectExpr(
            "symbol", f"{reason} AS reason"
        ),
        output_path,
    )
    predictions = symbols.where("probability_up IS NOT NULL").selectExpr(
        "symbol",
        "latest_candle_time",
        "latest_close_price",
        "rows_used",
        "up_share",
        "probability_up",
        f"{display.direction('probability_up')} AS prediction",
        f"round({display.confidence('probability_up')}, 2) AS confidence_pct",
        "train_log_loss",
    )
    return publish(predictions, f"{output_path}/predictions")


def fold_logistic_coefficients(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    scheme: WalkForward = WalkForward(),
    c_value: float = logistic.DEFAULT_C,
) -> DataFrame:
    """Fit a regularised, class-balanced logistic model for every symbol and fold, and return the coefficients.

    Writes `models`, where `converged` is false for fits that hit the iteration limit.
    """
    output_path = resolve_output_dir(spark, output_dir)
    models = publish(
        logistic.fit_folds(read_features(spark, data_dir), scheme, c_value),
        f"{output_path}/models",
    )
    n_unconverged = models.where("NOT converged").count()
    if n_unconverged:
        logger.warning(
            "%d logistic fits did not converge; they are marked in %s/models.",
            n_unconverged,
            output_path,
        )
    terms = f"array({', '.join(map(repr, logistic.TERMS))})"
    exploded = models.selectExpr(
        "*", "posexplode(coefficients) AS (place, coefficient)"
    )
    return exploded.selectExpr(
        "symbol", "fold", f"{terms}[place] AS term", "n_train", "coefficient"
    )


def pooled_tree_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    train: bool = True,
) -> DataFrame:
    """Train one boosted-tree model on all symbols, save it, and score every held-out bar with the saved model.

    Writes `model`. If `train` is false, the existing model is reused.
    """
    model_store = TreeModelStore(
        spark, f"{resolve_output_dir(spark, output_dir)}/model"
    )
    examples = folds.build_holdout_examples(read_features(spark, data_dir))
    if train:
        examples = examples.checkpoint()
        model_store.train(examples)
    return model_store.score(examples.where("is_test"))


def prediction_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stages: int = 2,
) -> DataFrame:
    """Backfill historical predictions by simulating daily retraining.

    Upserts `history` in `stages` date ranges of similar size, oldest first. Subsequent runs process only new dates
    and those affected by late, revised or retracted bars, and produce the same rows as a full rebuild.
    """
    store = BackfillStore(spark, resolve_output_dir(spark, output_dir))
    store.update(bars.read_bars(spark, data_dir, FEATURE_INPUTS), stages)
    return store.history.read()


def train_serving_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime | None = None,
) -> DataFrame:
    """Train one logistic model per symbol for `stream_model_serving` on the bars that arrived before `as_of`.

    Writes `models` with their feature order and scaling. Excluded symbols go to `rejected` with a reason.
    """
    output_path = resolve_output_dir(spark, output_dir)
    feed = CANDLE_FEED.read(spark, data_dir)
    training_bars = bars.build_bar_series(
        CANDLE_FEED.arrived(feed, None, as_of), FEATURE_INPUTS
    )
    models = serving.fit_models(
        compute_features(training_bars).select(*MODEL_ROW_SCHEMA)
    )
    symbols = checkpoint(
        feed.select("symbol").distinct().join(models, "symbol", "left")
    )
    reason = (
        f"IF(n_train >= {serving.MIN_TRAIN_ROWS}, 'one_label', 'too_short') AS reason"
    )
    write_rejected_symbols(
        symbols.where("coefficients IS NULL").selectExpr("symbol", reason), output_path
    )
    return serving.get_model_export(spark, output_path).replace(
        symbols.where("coefficients IS NOT NULL")
    )
