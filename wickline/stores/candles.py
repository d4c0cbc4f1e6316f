"""Store for candles aggregated from ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickline.functions import clock
from wickline.functions.columns import extend, alias_expressions
from wickline.operators import candles
from wickline.operators.ticks import first_ticks
from wickline.runtime import checkpoint
from wickline.sources.tables import PRICE_TICKS
from wickline.stores.table import DELETED_COL, Table


class CandleStore:
    """Candles updated by late-arriving ticks. Ticks are retained so that affected candles can be rebuilt."""

    def __init__(self, spark: SparkSession, path: str, minutes: int = 60) -> None:
        candles.require_day_divisors([minutes])
        self._minutes = minutes
        self.ticks = Table(
            spark,
            f"{path}/ticks",
            {**PRICE_TICKS.schema, "bucket": "timestamp"},
            sort_by=["bucket"],
        )
        schema = {
            "symbol": "string",
            "open_time": "timestamp",
            **dict.fromkeys(candles.OHLCV, "double"),
            "n_ticks": "bigint",
            **dict.fromkeys(
                ("last_ts", "first_received_at", "last_received_at"), "timestamp"
            ),
        }
        self.candles = Table(
            spark,
            f"{path}/candles",
            schema,
            ["symbol", "open_time"],
            sort_by=["open_time"],
        )

    def merge(self, batch_df: DataFrame, label: str) -> None:
        """Store the batch's new and superseding ticks, and rebuild the affected candles."""
        if self.candles.has(label):
            return
        # After a failure between the two writes, no tick appears new but the batch's candles still need writing.
        is_retry = self.ticks.has(label)
        bucket_expr = clock.bucket_start("ts", self._minutes)
        stored_df = self.ticks.lookup(
            batch_df.selectExpr("symbol", f"{bucket_expr} AS bucket"), "bucket"
        )
        deduplicated_df = checkpoint(_deduplicate_ticks(batch_df, stored_df))
        self.ticks.add(
            extend(deduplicated_df.where("is_new"), bucket=bucket_expr), label
        )
        rebuilt_df = candles.aggregate_tick_buckets(
            deduplicated_df.where("symbol IS NOT NULL"),
            self._minutes,
            last_ts="max(ts)",
            first_received_at="min(received_at)",
            last_received_at="max(received_at)",
            has_new="bool_or(is_new)",
        )
        updates_df = rebuilt_df if is_retry else rebuilt_df.where("has_new")
        # A late message with a lower id can remove a stored candle's only price, which deletes the candle.
        self.candles.add(
            updates_df.selectExpr("*", f"close IS NULL AS {DELETED_COL}"), label
        )


def _deduplicate_ticks(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the lowest-id tick per symbol and timestamp, with an `is_new` flag. Ties keep the stored tick.

    Stored ticks go through the batch's aggregation in separate columns to avoid a join.
    """
    key_cols = ["symbol", "ts"]
    value_cols = ["tick_id", "price", "volume", "received_at"]
    arrival_agg = {"received_at": "min_by(received_at, tick_id)"}
    prefixed_df = first_ticks(stored_df, **arrival_agg).selectExpr(
        *key_cols, *(f"{name} AS stored_{name}" for name in value_cols)
    )
    stored_aggs = {f"stored_{name}": f"max(stored_{name})" for name in value_cols}
    combined_df = first_ticks(
        batch_df.unionByName(prefixed_df, allowMissingColumns=True),
        **arrival_agg,
        **stored_aggs,
    )
    is_new = "coalesce(tick_id < stored_tick_id, stored_tick_id IS NULL)"
    value_exprs = {name: f"IF({is_new}, {name}, stored_{name})" for name in value_cols}
    return combined_df.selectExpr(
        *key_cols, *alias_expressions(value_exprs), f"{is_new} AS is_new"
    )
