"""Streaming jobs on live quotes and published records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickline.functions.columns import deduplicate_by_rank
from wickline.operators.published import find_new_alerts
from wickline.runtime import checkpoint, resolve_output_dir
from wickline.sources.quotes import get_latest_quotes, parse_quotes
from wickline.sources.records import valid_records
from wickline.sources.tables import CANDLE_FEED, PREDICTION_RECORDS, SPOT_QUOTES, Schema
from wickline.stores.scores import ScoreStore
from wickline.stores.table import SymbolTable, Table
from wickline.streaming.feeds import Feed, Live, Sink

_QUOTE_SCHEMA: Schema = {
    "asset": "string",
    "quote_id": "bigint",
    "fetched_at": "timestamp",
    "usd": "double",
    "usd_24h_change": "double",
    "n_quotes": "bigint",
}
_ALERTED_RECORD_SCHEMA: Schema = {
    "record_id": "bigint",
    "symbol": "string",
    "published_at": "timestamp",
    "generated_at": "timestamp",
    "prediction": "string",
    "confidence_pct": "double",
}
_ALERT_SCHEMA: Schema = {
    **_ALERTED_RECORD_SCHEMA,
    "previous_prediction": "string",
    "is_flip": "boolean",
}


def stream_latest_quotes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = Live(),
) -> DataFrame:
    """Upsert each asset's latest price and 24-hour change into `quotes`. Streaming state is one row per asset."""
    output_path = resolve_output_dir(spark, output_dir)
    quotes_table = Table(
        spark, f"{output_path}/quotes", _QUOTE_SCHEMA, ["asset"], compact_after=24
    )

    def build_sinks(stream: DataFrame) -> list[Sink]:
        return [
            Sink(
                "quotes",
                get_latest_quotes(parse_quotes(stream)),
                quotes_table.add,
                "update",
                has_state=True,
            )
        ]

    feed.run(spark, data_dir, output_path, [SPOT_QUOTES], build_sinks)
    return quotes_table.read()


def stream_prediction_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = Live(),
) -> DataFrame:
    """Append one alert to `outbox` for each new prediction, flagging changes of direction.

    Duplicates, corrections and reports superseded by a newer one do not trigger alerts.
    """
    output_path = resolve_output_dir(spark, output_dir)
    outbox_table = Table(spark, f"{output_path}/outbox", _ALERT_SCHEMA)
    last_alerts_table = SymbolTable(
        spark, f"{output_path}/last_alerts", _ALERTED_RECORD_SCHEMA
    )

    def merge_batch(batch_df: DataFrame, batch_label: str) -> None:
        records = checkpoint(valid_records(batch_df).select(*_ALERTED_RECORD_SCHEMA))
        alerts = outbox_table.add(
            find_new_alerts(
                records, last_alerts_table.lookup(records.select("symbol"))
            ),
            batch_label,
        )
        last_alerts_table.add(
            deduplicate_by_rank(alerts, ["symbol"], "generated_at"), batch_label
        )

    feed.run(
        spark,
        data_dir,
        output_path,
        [PREDICTION_RECORDS],
        lambda stream: [Sink("alerts", stream, merge_batch)],
    )
    return outbox_table.read()


def stream_accuracy_scoreboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = Live(),
) -> DataFrame:
    """Evaluate streamed predictions against the bar stream and maintain each symbol's running accuracy in `scores`.

    Either side may arrive arbitrarily late or be corrected afterwards, and a watermarked stream-stream join
    cannot retract its output. Both sides are stored instead, and days that changed on either are re-evaluated.
    """
    output_path = resolve_output_dir(spark, output_dir)
    score_store = ScoreStore(spark, output_path)

    def merge_batch(batch_df: DataFrame, batch_label: str) -> None:
        records, bars = (
            batch_df.where(f"{side} IS NOT NULL").select(f"{side}.*")
            for side in ("record", "bar")
        )
        score_store.merge(valid_records(records), bars, batch_label)

    def build_sinks(record_stream: DataFrame, bar_stream: DataFrame) -> list[Sink]:
        combined_stream = record_stream.selectExpr("struct(*) AS record").unionByName(
            bar_stream.selectExpr("struct(*) AS bar"), allowMissingColumns=True
        )
        return [Sink("scores", combined_stream, merge_batch)]

    feed.run(
        spark, data_dir, output_path, [PREDICTION_RECORDS, CANDLE_FEED], build_sinks
    )
    return score_store.scores.read()
