"""Jobs that incrementally merge a landing table into a persistent store, one batch (delivery) at a time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wickline.functions.columns import quote_identifiers
from wickline.operators.candles import OHLCV
from wickline.runtime import resolve_output_dir
from wickline.sources.records import RECORD_SCHEMA
from wickline.sources.tables import (
    CANDLE_FEED,
    CHART_PAYLOADS,
    PREDICTION_RECORDS,
    PRICE_TICKS,
    SourceTable,
    delivery_number_sql,
)
from wickline.stores.bars import FeatureStore
from wickline.stores.candles import CandleStore
from wickline.stores.counting import (
    CountingStore,
    open_validated_bar_store,
    open_latest_record_store,
    open_fetched_tick_store,
)
from wickline.stores.export import publish


def _load(
    store: CountingStore, source: SourceTable, data_dir: str, n_batches: int
) -> DataFrame:
    for batch in source.deliveries(source.read(store.table.spark, data_dir), n_batches):
        store.merge(batch)
    return store.table.read()


def payload_tick_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    deliveries: int = 2,
) -> DataFrame:
    """Merge overlapping responses from successive runs into the persistent `ticks` table."""
    ticks = _load(
        open_fetched_tick_store(spark, resolve_output_dir(spark, output_dir)),
        CHART_PAYLOADS,
        data_dir,
        deliveries,
    )
    return ticks.selectExpr(
        "* EXCEPT (lowest_price, highest_price)",
        "(lowest_price < highest_price) IS TRUE AS was_revised",
    )


def candle_feed_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    deliveries: int = 2,
) -> DataFrame:
    """Upsert exchange bars into `bars`, handling partial, revised, duplicate and late bars, and flag invalid ones."""
    return _load(
        open_validated_bar_store(spark, resolve_output_dir(spark, output_dir)),
        CANDLE_FEED,
        data_dir,
        deliveries,
    )


def latest_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    deliveries: int = 2,
) -> DataFrame:
    """Maintain the latest prediction per symbol, handling duplicate, corrected and out-of-order records.

    Upserts `current` and writes its records as JSON to `predictions`.
    """
    output_path = resolve_output_dir(spark, output_dir)
    current = _load(
        open_latest_record_store(spark, output_path),
        PREDICTION_RECORDS,
        data_dir,
        deliveries,
    )
    publish(
        current.selectExpr(*quote_identifiers(RECORD_SCHEMA)),
        f"{output_path}/predictions",
        "json",
    )
    return current


def candle_store_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cuts: Sequence[datetime] = (),
) -> DataFrame:
    """Incrementally merge ticks into hourly `candles`, recomputing only the candles affected by each batch.

    Each arrival time in `cuts` starts a new batch. Batches are numbered from 1.
    """
    store = CandleStore(spark, resolve_output_dir(spark, output_dir))
    for batch_id, batch in PRICE_TICKS.deliveries_at(
        PRICE_TICKS.read(spark, data_dir), cuts
    ).items():
        store.merge(batch, batch_id)
    return store.candles.read().selectExpr(
        "symbol",
        "open_time",
        *OHLCV,
        "n_ticks",
        f"{delivery_number_sql('first_received_at', cuts)} AS first_delivery",
        f"{delivery_number_sql('last_received_at', cuts)} AS last_delivery",
    )


def feature_store_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cuts: Sequence[datetime] = (),
) -> DataFrame:
    """Incrementally update the `features` table with new, late and revised bars.

    Each arrival time in `cuts` starts a new batch. `row_state` shows how the last batch affected each row.
    """
    store = FeatureStore(spark, resolve_output_dir(spark, output_dir))
    batches = CANDLE_FEED.deliveries_at(CANDLE_FEED.read(spark, data_dir), cuts)
    for batch_id, batch in batches.items():
        store.merge(batch, batch_id)
    return store.with_row_state(list(batches)[-1])
