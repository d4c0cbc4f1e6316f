"""Upserted tables that also count each row's source messages."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wickline.functions.columns import (
    extend,
    deduplicate_by_rank,
    quote_identifiers,
    summarise,
)
from wickline.operators import bars
from wickline.operators.published import get_latest_records
from wickline.runtime import (
    MeasuredCheckpoint,
    checkpoint,
    size_aware_join,
    checkpoint_with_metrics,
)
from wickline.sources.payloads import parse_payloads, explode_ticks
from wickline.sources.records import RECORD_SCHEMA, valid_records
from wickline.sources.tables import CANDLE_SCHEMA
from wickline.stores.table import DELETED_COL, SymbolTable, Table


@dataclass(frozen=True)
class CountingStore:
    """An upserted table that counts messages and therefore requires exactly-once processing.

    New message ids are committed to a ledger, then their messages are merged into the table, labelled with that
    commit number. If a job fails in between, the next merge rolls back those ids so that they are counted on
    redelivery. `expand` converts messages to table rows with the message id and a count of one, and `combine`
    aggregates to one row per key. Messages are expanded where they are read, so raw bodies are never shuffled.
    """

    ledger: Table
    table: Table
    expand: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame]
    time: str | None = None

    def merge(self, batch_df: DataFrame) -> None:
        self._take_back_unfolded()
        (id_col,) = self.ledger.key
        ids_df = summarise(batch_df, [id_col], copies="count(*)")
        if self.ledger.commits():
            incoming_ids = checkpoint_with_metrics(ids_df, **self._id_range)
            processed_df = self.ledger.read_narrowed(
                lambda df: self._within(df, incoming_ids)
            )
            ids_df = incoming_ids.rows.join(processed_df, id_col, "left_anti")
        new_ids = checkpoint_with_metrics(
            ids_df, copies="max(copies)", **self._id_range
        )
        if not new_ids.size_bytes:
            return
        expanded_df = size_aware_join(
            self.expand(self._within(batch_df, new_ids)), new_ids, [id_col], "inner"
        )
        if new_ids.figures["copies"] > 1:
            expanded_df = expanded_df.dropDuplicates([id_col, *self.table.key])
        self.ledger.add(new_ids.rows)
        self.table.add(self._merged(expanded_df), str(self.ledger.commits()[-1].number))

    def _merged(self, df: DataFrame) -> DataFrame:
        updates_df = self.combine(df).selectExpr(*quote_identifiers(self.table.schema))
        if not self.table.commits():
            return updates_df
        updates_df = checkpoint(updates_df)
        return self.combine(
            self.table.lookup(
                updates_df.select(*self.table.key), self.time
            ).unionByName(updates_df)
        )

    def _take_back_unfolded(self) -> None:
        for last_delta in [
            commit for commit in self.ledger.commits() if commit.kind == "delta"
        ][-1:]:
            if not last_delta.label and not self.table.has(str(last_delta.number)):
                self.ledger.add(
                    extend(self.ledger.changes(last_delta), **{DELETED_COL: "true"}),
                    f"undo-{last_delta.number}",
                )

    @property
    def _id_range(self) -> dict[str, str]:
        return {
            "lowest": f"min({self.ledger.key[0]})",
            "highest": f"max({self.ledger.key[0]})",
        }

    def _within(self, df: DataFrame, ids: MeasuredCheckpoint) -> DataFrame:
        """Filter `df` to the range of the given ids, using a predicate that is pushed down to the scan."""
        return df.where(
            col(self.ledger.key[0]).between(
                ids.figures["lowest"], ids.figures["highest"]
            )
        )


def open_fetched_tick_store(spark: SparkSession, path: str) -> CountingStore:
    """Open the store of ticks from price history responses, keeping the latest fetch of each tick."""
    key_cols = ["symbol", "lookback_days", "ts"]
    schema = {
        "symbol": "string",
        "lookback_days": "int",
        "ts": "timestamp",
        "price": "double",
        "volume": "double",
        "payload_id": "bigint",
        "run_at": "timestamp",
        "n_payloads": "bigint",
        "lowest_price": "double",
        "highest_price": "double",
    }

    def expand(payloads_df: DataFrame) -> DataFrame:
        ticks_df = explode_ticks(
            parse_payloads(payloads_df),
            "symbol",
            "lookback_days",
            "payload_id",
            "run_at",
        )
        return extend(
            ticks_df, n_payloads="1L", lowest_price="price", highest_price="price"
        )

    def combine(ticks_df: DataFrame) -> DataFrame:
        price_range_aggs = {
            "lowest_price": "min(lowest_price)",
            "highest_price": "max(highest_price)",
        }
        return deduplicate_by_rank(
            ticks_df,
            key_cols,
            "struct(run_at, payload_id)",
            n_payloads="sum(n_payloads)",
            **price_range_aggs,
        )

    table = Table(spark, f"{path}/ticks", schema, key_cols, sort_by=["ts"])
    return CountingStore(
        _open_ledger(spark, path, "payload_id"), table, expand, combine, "ts"
    )


def open_validated_bar_store(spark: SparkSession, path: str) -> CountingStore:
    """Open the store of each exchange bar's latest version, version count and validation status."""
    schema = {
        "symbol": "string",
        "open_time": "timestamp",
        "candle_id": "bigint",
        **CANDLE_SCHEMA,
    }
    schema |= {"n_versions": "bigint", "status": "string"}

    def expand(feed_df: DataFrame) -> DataFrame:
        return extend(feed_df, n_versions="1L")

    def combine(versions_df: DataFrame) -> DataFrame:
        return extend(
            bars.deduplicate_bars(versions_df, n_versions="sum(n_versions)"),
            status=bars.BAR_STATUS,
        )

    table = Table(
        spark, f"{path}/bars", schema, ["symbol", "open_time"], sort_by=["open_time"]
    )
    return CountingStore(
        _open_ledger(spark, path, "candle_id"), table, expand, combine, "open_time"
    )


def open_latest_record_store(spark: SparkSession, path: str) -> CountingStore:
    """Open the store of each symbol's most recently generated valid record and its valid record count."""
    schema = {
        "record_id": "bigint",
        "published_at": "timestamp",
        **RECORD_SCHEMA,
        "n_records": "bigint",
    }
    return CountingStore(
        _open_ledger(spark, path, "record_id"),
        SymbolTable(spark, f"{path}/current", schema),
        expand=lambda publications_df: extend(
            valid_records(publications_df), n_records="1L"
        ),
        combine=lambda records_df: get_latest_records(
            records_df, count="sum(n_records)"
        ),
    )


def _open_ledger(spark: SparkSession, path: str, id_col: str) -> Table:
    return Table(
        spark, f"{path}/ledger", {id_col: "bigint"}, [id_col], sort_by=[id_col]
    )
