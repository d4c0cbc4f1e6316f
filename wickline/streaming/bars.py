"""Streaming jobs on the exchange feed. A revised bar overwrites its previous version regardless of age."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wickline.functions.columns import extend
from wickline.models import serving
from wickline.models.report import materialize_features, predict_and_validate
from wickline.operators import indicators
from wickline.operators.bars import with_required_bar_count, select_recent_bars
from wickline.operators.features import FEATURE_INPUTS
from wickline.operators.rolling import evaluate_at_latest_bar, get_lookback_rows
from wickline.runtime import resolve_output_dir
from wickline.sources.settings import read_settings
from wickline.sources.tables import CANDLE_FEED, Schema
from wickline.stores.bars import BarStore
from wickline.stores.table import SymbolTable, Table
from wickline.streaming.feeds import Feed, Job, Live, Sink

_LIVE_INDICATORS = (
    partial(indicators.returns, periods=[1]),
    indicators.ema_distance,
    indicators.macd,
    indicators.rsi,
    indicators.bollinger,
    indicators.true_range,
)
_INDICATOR_ROW_SCHEMA: Schema = {
    "open_time": "timestamp",
    "close": "double",
    "n_bars": "bigint",
    **dict.fromkeys(
        ("ret_1", "ema_12", "ema_26", "macd_hist", "rsi_14", "bb_pct_b", "atr_14"),
        "double",
    ),
}
_PREDICTION_ROW_SCHEMA: Schema = {
    "latest_candle_time": "timestamp",
    "latest_close_price": "double",
    "rows_used": "bigint",
    "n_folds": "int",
    "prediction": "string",
    **dict.fromkeys(
        ("probability_up", "confidence_pct", "walk_forward_accuracy"), "double"
    ),
}


def _make_recompute_job(
    name: str, merge_batch: Callable[[DataFrame, str], None]
) -> Job:
    return lambda stream: [Sink(name, stream, merge_batch, redoes_history=True)]


def stream_indicators(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = Live(),
) -> DataFrame:
    """Update each symbol's latest trend and momentum in `indicators` as new, revised or late bars arrive."""
    output_path = resolve_output_dir(spark, output_dir)
    bar_store = BarStore(spark, output_path)
    indicators_table = SymbolTable(
        spark, f"{output_path}/indicators", _INDICATOR_ROW_SCHEMA
    )

    def merge_batch(batch_df: DataFrame, batch_label: str) -> None:
        changed_symbols = (
            bar_store.merge(batch_df, batch_label).select("symbol").distinct()
        )
        lookback_bars = bar_store.newest(
            extend(changed_symbols, wanted=str(get_lookback_rows(*_LIVE_INDICATORS))),
            ["high", "low", "close", "n_older"],
        )
        indicators_table.refresh(
            changed_symbols,
            extend(
                evaluate_at_latest_bar(lookback_bars, *_LIVE_INDICATORS),
                n_bars="n_bars + n_older",
            ),
            batch_label,
        )

    feed.run(
        spark,
        data_dir,
        output_path,
        [CANDLE_FEED],
        _make_recompute_job("indicators", merge_batch),
    )
    return indicators_table.read()


def stream_prediction_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = Live(),
) -> DataFrame:
    """Retrain a symbol's model and update its row in `predictions` whenever its bars change."""
    output_path = resolve_output_dir(spark, output_dir)
    bar_store = BarStore(spark, output_path)
    predictions_table = SymbolTable(
        spark, f"{output_path}/predictions", _PREDICTION_ROW_SCHEMA
    )

    def merge_batch(batch_df: DataFrame, batch_label: str) -> None:
        changed_symbols = (
            bar_store.merge(batch_df, batch_label).select("symbol").distinct()
        )
        settings = read_settings(spark, data_dir)
        recent_bars = select_recent_bars(
            bar_store.newest(
                with_required_bar_count(changed_symbols, settings), FEATURE_INPUTS
            ),
            settings,
        )
        predictions_table.refresh(
            changed_symbols,
            predict_and_validate(materialize_features(recent_bars)).where(
                "prediction IS NOT NULL"
            ),
            batch_label,
        )

    feed.run(
        spark,
        data_dir,
        output_path,
        [CANDLE_FEED],
        _make_recompute_job("predictions", merge_batch),
    )
    return predictions_table.read()


def stream_model_serving(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    *,
    feed: Feed = Live(),
    since: datetime | None = None,
) -> DataFrame:
    """Score incoming bars with the `models` that `train_serving_models` saved in the output directory.

    Late and revised bars insert, update or delete rows in `scores`. If `since` is set, bars that arrived before
    it are backfilled in a single batch and only the rest are streamed.
    """
    output_path = resolve_output_dir(spark, output_dir)
    model_export = serving.get_model_export(spark, output_path)
    bar_store = BarStore(spark, output_path)
    scores_table = Table(
        spark,
        f"{output_path}/scores",
        serving.SERVED_SCORE_SCHEMA,
        ["symbol", "open_time"],
        sort_by=["open_time"],
    )
    model_version = model_export.version()
    if not model_version:
        raise FileNotFoundError(f"There are no models in {model_export.path}.")
    if any(
        not commit.label.startswith(model_version) for commit in scores_table.commits()
    ):
        raise ValueError(
            f"{scores_table.path} holds the scores of other models. Train into a new output folder."
        )

    def merge_batch(batch_df: DataFrame, batch_label: str) -> None:
        if not scores_table.has(f"{model_version}-{batch_label}"):
            features, replaced_rows = bar_store.redo_features(
                batch_df, batch_label, scores_table
            )
            scores_table.refresh(
                replaced_rows,
                serving.score(features, model_export.read()),
                f"{model_version}-{batch_label}",
            )

    if since:
        backfill_label, backfill_df = next(
            iter(
                CANDLE_FEED.deliveries_at(
                    CANDLE_FEED.read(spark, data_dir), [since]
                ).items()
            )
        )
        merge_batch(backfill_df, backfill_label)
    streaming_source = replace(CANDLE_FEED, since=since)
    feed.run(
        spark,
        data_dir,
        output_path,
        [streaming_source],
        _make_recompute_job("scores", merge_batch),
    )
    return scores_table.read()
