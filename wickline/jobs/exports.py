"""Jobs that export candle histories and feature tables as files for downstream tools."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from wickline.functions.columns import summarise
from wickline.jobs.ingest import candle_csv_load
from wickline.jobs.rejections import write_rejected_symbols
from wickline.operators import ladder
from wickline.operators.bars import priced_bars
from wickline.operators.candles import resample_ticks
from wickline.operators.features import (
    FEATURE_INPUTS,
    FEATURE_SCHEMA,
    MODEL_ROW_SCHEMA,
    compute_features,
)
from wickline.operators.series import Series
from wickline.operators.snapshots import compute_point_in_time_features
from wickline.operators.ticks import build_tick_series
from wickline.runtime import checkpoint, resolve_output_dir
from wickline.sources.settings import SettingsOverrides
from wickline.sources.tables import CANDLE_SCHEMA, CANDLE_FEED, PRICE_TICKS
from wickline.stores.export import Export, publish


def candle_files(spark: SparkSession, output_path: str) -> Export:
    """Return the candle CSV export under `output_path`."""
    return Export(
        spark, f"{output_path}/candles", {"symbol": "string", **CANDLE_SCHEMA}, "csv"
    )


def feature_files(spark: SparkSession, output_path: str) -> Export:
    """Return the feature CSV export under `output_path`."""
    schema = {"symbol": "string", **CANDLE_SCHEMA, **FEATURE_SCHEMA, "target_up": "int"}
    return Export(spark, f"{output_path}/features", schema, "csv")


def _summarize_features(features: DataFrame) -> DataFrame:
    return summarise(
        features,
        ["symbol"],
        n_feature_rows="count(*)",
        up_share="avg(target_up)",
        last_feature_time="max(open_time)",
    )


def candle_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    loose_files: bool = False,
    overrides: SettingsOverrides = SettingsOverrides(),
    strict: bool = False,
) -> DataFrame:
    """Build each symbol's best candle history from raw price history responses and export it as CSV.

    Writes `candles`, sorted by time within each symbol. Excluded symbols go to `rejected` with a reason.
    """
    output_path = resolve_output_dir(spark, output_dir)
    histories = ladder.build_run_histories(
        ladder.read_latest_runs(spark, data_dir, overrides, loose_files)
    )
    rejected = histories.choices.where("status != 'ok'").selectExpr(
        "symbol", "status AS reason", "n_candles"
    )
    write_rejected_symbols(rejected, output_path, strict)
    return candle_files(spark, output_path).replace(histories.candles.sorted_rows())


def feature_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    loose_files: bool = False,
) -> DataFrame:
    """Build the feature table from candle CSV lines and export it as CSV, keeping the last line for duplicate bars.

    Writes `features`, each symbol's usable row count and fraction of up labels to `summary`, and the parsed
    lines, including quarantined ones, to `candle_lines`.
    """
    output_path = resolve_output_dir(spark, output_dir)
    valid_lines = candle_csv_load(
        spark, data_dir, output_path, loose_files=loose_files
    ).where("status = 'ok'")
    bars = Series.of(valid_lines).transform(priced_bars, "line_id")
    features = checkpoint(compute_features(bars).sorted_rows())
    publish(_summarize_features(features), f"{output_path}/summary")
    return feature_files(spark, output_path).replace(features)


def candle_feature_handoff(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stage: Literal["both", "candles", "features"] = "both",
) -> DataFrame:
    """Export candles, compute features from the exported files only, and summarise each symbol.

    The feature export inherits the version of its source candle export. When running both stages, the job resumes
    at the feature stage if candles exist without matching features; otherwise it starts from scratch.
    """
    output_path = resolve_output_dir(spark, output_dir)
    candles = candle_files(spark, output_path)
    features = feature_files(spark, output_path)
    features_pending = candles.version() not in (None, features.version())
    if stage == "candles" or (stage == "both" and not features_pending):
        candle_export(spark, data_dir, output_path)
    if not candles.version():
        raise FileNotFoundError(
            f"There are no finished candle files in {candles.path}."
        )
    bars = candles.read()
    if stage != "candles":
        # Checkpoint because the bars are used three times, and even a single-column read scans the entire CSV.
        bars = checkpoint(bars)
        features.replace(
            compute_features(Series.of(bars)).sorted_rows(), candles.version()
        )

    candle_stats = summarise(
        bars,
        ["symbol"],
        n_candles="count(*)",
        first_open_time="min(open_time)",
        last_open_time="max(open_time)",
    )
    if stage == "candles":
        return candle_stats
    return candle_stats.join(
        _summarize_features(features.read()), "symbol", "left"
    ).fillna(0, ["n_feature_rows"])


def tick_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    minutes: int = 15,
) -> DataFrame:
    """Resample the raw tick feed into candles (15-minute by default) and write the feature table to `features`."""
    candles = resample_ticks(
        build_tick_series(PRICE_TICKS.read(spark, data_dir)), minutes
    )
    features = compute_features(candles.select(*FEATURE_INPUTS).recounted())
    return publish(
        features.rows(*MODEL_ROW_SCHEMA),
        f"{resolve_output_dir(spark, output_dir)}/features",
    )


def point_in_time_training_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a point-in-time correct `training_set`, using only the data available when each bar arrived.

    This avoids look-ahead bias: the current history includes late bars and revisions unavailable at serving time.
    """
    examples = compute_point_in_time_features(CANDLE_FEED.read(spark, data_dir))
    return publish(examples, f"{resolve_output_dir(spark, output_dir)}/training_set")
