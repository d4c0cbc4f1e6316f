"""Streaming job that refreshes the published predictions hourly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickline.runtime import resolve_output_dir
from wickline.sources.settings import read_settings
from wickline.sources.tables import CHART_PAYLOADS
from wickline.stores.reports import ReportStore
from wickline.streaming.feeds import Feed, Live, Sink


def hourly_report_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = Live(),
) -> DataFrame:
    """Process hourly runs as they arrive and update each symbol's JSON record in `predictions`.

    A failed run is logged in `runs` and leaves the previous record unchanged.
    """
    output_path = resolve_output_dir(spark, output_dir)
    report_store = ReportStore(spark, output_path)

    def merge_batch(payloads: DataFrame, batch_label: str) -> None:
        report_store.merge(payloads, read_settings(spark, data_dir), batch_label)

    feed.run(
        spark,
        data_dir,
        output_path,
        [CHART_PAYLOADS],
        lambda stream: [Sink("reports", stream, merge_batch)],
    )
    return report_store.records().select(
        "symbol",
        "run_at",
        "interval",
        "latest_candle_time",
        "latest_close_price",
        "rows_used",
        "prediction",
        "probability_up",
        "confidence_pct",
        "walk_forward_accuracy",
        "n_runs",
        "failed_runs_since",
    )
