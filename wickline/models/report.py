"""Build each symbol's published prediction record from its candles."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wickline.functions import clock, display
from wickline.functions.columns import extend, summarise
from wickline.models import logistic, trees
from wickline.models.boosting import PRIMARY, Boosting
from wickline.operators.features import MODEL_ROW_SCHEMA, compute_features
from wickline.operators.folds import WalkForward
from wickline.operators.ladder import RUN_KEY, RunHistories
from wickline.operators.series import Series
from wickline.runtime import checkpoint
from wickline.sources.records import RECORD_SCHEMA
from wickline.sources.tables import Schema

# Output schema of a record, with both timestamps serialised as ISO-8601 strings.
PUBLISHED_RECORD_SCHEMA: Schema = {
    **RECORD_SCHEMA,
    "generated_at": "string",
    "latest_candle_time": "string",
}
RUN_REPORT_SCHEMA: Schema = {
    "run_at": "timestamp",
    "status": "string",
    **PUBLISHED_RECORD_SCHEMA,
}

_DATA_SOURCE = "Candles resampled from price history points"
_DISCLAIMER = (
    "For study only, not financial advice. Expect accuracy near that of a coin flip."
)


def materialize_features(bars: Series) -> Series:
    """Compute and checkpoint the features so the tree and logistic models can both reuse them."""
    return compute_features(bars).select(*MODEL_ROW_SCHEMA).checkpoint().regrouped()


def predict_and_validate(
    features: Series,
    settings: Boosting = PRIMARY,
    train_on_last: bool = True,
    scheme: WalkForward = WalkForward(),
) -> DataFrame:
    """Return the tree model's next-bar prediction and the walk-forward accuracy for each series.

    Accuracy is measured with the logistic model, as a cheap estimate of how predictable the series is.
    `prediction` is null for series with only one label class.
    """
    predictions_df = extend(
        trees.score_newest(features, settings, train_on_last),
        prediction=display.direction("probability_up"),
        confidence_pct=f"round({display.confidence('probability_up')}, 2)",
        probability_up="round(probability_up, 4)",
    )
    return predictions_df.join(
        logistic.walk_forward_accuracy(features, scheme).drop("rows_used"),
        list(features.keys),
    )


def build_run_reports(
    histories: RunHistories,
    settings: Boosting = PRIMARY,
    train_on_last: bool = True,
    scheme: WalkForward = WalkForward(),
) -> DataFrame:
    """Return one report per run. `status` is `ok` for a complete record and the failure reason otherwise."""
    predictions_df = predict_and_validate(
        materialize_features(histories.candles), settings, train_on_last, scheme
    )
    return _format_reports(
        histories.choices,
        extend(predictions_df, is_trainable="prediction IS NOT NULL"),
        settings,
    )


def build_latest_run_reports(histories: RunHistories) -> DataFrame:
    """Like `build_run_reports`, but only each symbol's latest `ok` run is trained and gets a `prediction`.

    A run's success can be determined from its labels, so a backlog of runs costs only one model per symbol.
    """
    features = materialize_features(histories.candles)
    trainability_df = checkpoint(
        features.summarise(is_trainable="min(target_up) < max(target_up)")
    )
    latest_runs_df = summarise(
        trainability_df.where("is_trainable"), ["symbol"], run_at="max(run_at)"
    )
    predictions_df = predict_and_validate(features.join(latest_runs_df, "inner"))
    return _format_reports(
        histories.choices,
        trainability_df.join(predictions_df, list(RUN_KEY), "left"),
        PRIMARY,
    )


def _format_reports(
    runs_df: DataFrame, predictions_df: DataFrame, settings: Boosting
) -> DataFrame:
    reports_df = extend(
        runs_df.join(predictions_df, list(RUN_KEY), "left"),
        status="""CASE
            WHEN status != 'ok' THEN status
            WHEN is_trainable IS NULL THEN 'no_feature_rows'
            WHEN NOT is_trainable THEN 'one_label'
            ELSE 'ok' END""",
        generated_at=clock.format_iso("run_at"),
        interval="concat(interval_minutes, 'm')",
        latest_candle_time=clock.format_iso("latest_candle_time"),
        data_source=repr(_DATA_SOURCE),
        model_type=repr(settings.name),
        disclaimer=repr(_DISCLAIMER),
    )
    return reports_df.select(*RUN_REPORT_SCHEMA)
