"""Stores for exchange bars and the feature table derived from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wickline.functions import clock
from wickline.functions.columns import extend, alias_expressions, summarise
from wickline.operators import bars
from wickline.operators.features import (
    FEATURE_INPUTS,
    FEATURE_LOOKBACK,
    MODEL_ROW_SCHEMA,
    compute_features,
)
from wickline.operators.series import Series, over
from wickline.runtime import checkpoint
from wickline.sources.tables import CANDLE_SCHEMA
from wickline.stores.table import DELETED_COL, Table

_BAR_KEY = ["symbol", "open_time"]
_BAR_DAY = clock.utc_day_start("open_time")
_LOG2_WIDTH = (
    f"int(log2(greatest({clock.elapsed('open_time', bars.BAR_END, clock.MINUTE)}, 1)))"
)


class BarStore:
    """Append-only log of the exchange bar versions that were the latest on arrival.

    Each version's `count_change` records whether it added or removed a priced bar, and `counts` holds the daily
    sums. Jobs use that small table as an index to read only the days they need from the log. The log is
    clustered by `width`, the log2 of a bar's duration in minutes, and each width gets its own day filter, so
    reading years of bars for a daily symbol does not scan old minute bars.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = {
            "symbol": "string",
            "candle_id": "bigint",
            **CANDLE_SCHEMA,
            "width": "int",
            "count_change": "int",
        }
        self.log = Table(spark, f"{path}/bars", schema, sort_by=["width", "open_time"])
        counts_schema = {
            "symbol": "string",
            "width": "int",
            "day": "timestamp",
            "bars": "bigint",
        }
        self.counts = Table(spark, f"{path}/bar_counts", counts_schema)

    def merge(self, batch_df: DataFrame, label: str) -> DataFrame:
        """Append versions newer than the stored ones, and return the `symbol` and `day` values they affect."""
        stored_df = bars.deduplicate_bars(
            self.log.lookup(batch_df.select(*_BAR_KEY), "open_time")
        )
        stored_versions_df = stored_df.selectExpr(
            *_BAR_KEY, "candle_id AS stored_id", f"{bars.HAS_PRICES} AS was_priced"
        )
        joined_df = bars.deduplicate_bars(batch_df).join(
            stored_versions_df, _BAR_KEY, "left"
        )
        newer_df = joined_df.where("stored_id IS NULL OR candle_id > stored_id")
        count_change = f"int({bars.HAS_PRICES}) - int(was_priced IS TRUE)"
        entries_df = extend(newer_df, width=_LOG2_WIDTH, count_change=count_change)
        # Partition by range: hash partitioning would scatter a long history's latest bars across all of its files.
        added_df = self.log.add(
            entries_df.repartitionByRange(*self.log.sort_by, "symbol"), label
        )
        count_changes_df = summarise(
            extend(added_df, day=_BAR_DAY),
            ["symbol", "width", "day"],
            bars="sum(count_change)",
        )
        return self.counts.add(count_changes_df, label).select("symbol", "day")

    def daily_counts(self, symbols_df: DataFrame) -> DataFrame:
        """Return the rows of `symbols_df` with a `bars` count for each `day` that has at least one bar."""
        counts_df = self.counts.read().join(symbols_df, "symbol")
        return summarise(
            counts_df, [*symbols_df.columns, "day"], bars="sum(bars)"
        ).where("bars > 0")

    def affected(self, changed_days_df: DataFrame, lookback_rows: int = 0) -> DataFrame:
        """Return each changed symbol's first day to recompute (`redo_from`) and to read for `lookback_rows` (`since`).

        The label of the bar before the first change may also change, so the last earlier day with a bar is recomputed.
        """
        first_days_df = summarise(changed_days_df, ["symbol"], first_day="min(day)")
        prior_days_df = self.daily_counts(first_days_df).where("day < first_day")
        lookback_df = extend(
            prior_days_df,
            wanted=f"{lookback_rows} + first(bars) {over(['symbol'], ['day DESC'])}",
        )
        return first_days_df.join(
            bars.compute_lookback_spans(lookback_df, last_day="max(day)"),
            "symbol",
            "left",
        ).selectExpr(
            "symbol",
            "coalesce(since, first_day) AS since",
            "coalesce(last_day, first_day) AS redo_from",
        )

    def scan(self, spans: DataFrame) -> DataFrame:
        """Read the log, pruned to the widths and days that cover each symbol in `spans` from `since` onward."""
        counts_df = (
            self.counts.read()
            .join(spans, "symbol")
            .where(f"day >= {clock.utc_day_start('since')}")
        )
        days_by_width = summarise(
            counts_df, ["width"], days=f"collect_set({clock.epoch_day('day')})"
        ).collect()
        predicates = (
            f"width = {row.width} AND {clock.day_range_predicate('open_time', row.days)}"
            for row in days_by_width
        )
        return self.log.read().where(" OR ".join(predicates) or "false")

    def series(self, spans: DataFrame, columns: Sequence[str]) -> Series:
        """Return priced bars for each symbol in `spans` from `since` onward. `columns` may include span columns."""
        span_aggs = {name: f"max({name})" for name in columns if name in spans.columns}
        spans = checkpoint(spans)
        versions = Series.of(checkpoint(bars.filter_to_spans(self.scan(spans), spans)))
        return versions.transform(bars.priced_bars, **span_aggs).select(*columns)

    def newest(self, symbols_df: DataFrame, columns: Sequence[str]) -> Series:
        """Return at least the latest `wanted` bars per row of `symbols_df`. `n_older` counts the omitted bars."""
        return self.series(
            bars.compute_lookback_spans(self.daily_counts(symbols_df)), columns
        )

    def redo_features(
        self, batch_df: DataFrame, label: str, derived_table: Table
    ) -> tuple[Series, DataFrame]:
        """Merge a batch, and return the recomputed feature rows and the `derived_table` rows they replace."""
        spans = checkpoint(self.affected(self.merge(batch_df, label), FEATURE_LOOKBACK))
        features = compute_features(
            self.series(spans, [*FEATURE_INPUTS, "redo_from"])
        ).where("open_time >= redo_from")
        recomputed_spans = spans.selectExpr("symbol", "redo_from AS since")
        return features, derived_table.read_narrowed(
            lambda df: bars.filter_to_spans(df, recomputed_spans)
        )


class FeatureStore:
    """Stored feature table. `added_by` and `relabelled_by` identify the batches that inserted and relabelled a row."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.bars = BarStore(spark, path)
        schema = {**MODEL_ROW_SCHEMA, "added_by": "string", "relabelled_by": "string"}
        self.features = Table(
            spark, f"{path}/features", schema, _BAR_KEY, sort_by=["open_time"]
        )

    def merge(self, batch_df: DataFrame, label: str) -> None:
        """Recompute each changed symbol from just before its first changed bar, and write the rows that differ."""
        if self.features.has(label):
            return
        recomputed, stored_df = self.bars.redo_features(batch_df, label, self.features)
        value_struct = f"struct({', '.join(name for name in MODEL_ROW_SCHEMA if name not in _BAR_KEY)})"
        joined_df = recomputed.rows(*_BAR_KEY, f"{value_struct} AS new").join(
            stored_df.selectExpr(
                *_BAR_KEY, f"{value_struct} AS old", "added_by", "relabelled_by"
            ),
            _BAR_KEY,
            "full",
        )
        is_relabelled = (
            "new.target_up != old.target_up OR new.label_known != old.label_known"
        )
        metadata_exprs = {
            "added_by": f"coalesce(added_by, '{label}')",
            "relabelled_by": f"IF({is_relabelled}, '{label}', relabelled_by)",
            DELETED_COL: "new IS NULL",
        }
        self.features.add(
            joined_df.where("NOT new <=> old").selectExpr(
                *_BAR_KEY, "new.*", *alias_expressions(metadata_exprs)
            ),
            label,
        )

    def with_row_state(self, label: str) -> DataFrame:
        """Return the stored rows with their `row_state` for batch `label`: `new`, `relabelled` or `kept`."""
        state_expr = f"CASE '{label}' WHEN added_by THEN 'new' WHEN relabelled_by THEN 'relabelled' ELSE 'kept' END"
        return self.features.read().selectExpr(
            *MODEL_ROW_SCHEMA, f"{state_expr} AS row_state"
        )
