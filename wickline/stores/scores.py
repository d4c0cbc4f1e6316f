"""Running accuracy scores per symbol, from published records and exchange bars that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickline.functions import clock
from wickline.functions.columns import extend, summarise
from wickline.operators import outcomes
from wickline.operators.bars import filter_to_spans
from wickline.runtime import checkpoint
from wickline.sources.tables import Schema
from wickline.stores.bars import BarStore
from wickline.stores.table import DELETED_COL, SymbolTable, Table

_REPORT_DAY_SCHEMA: Schema = {"symbol": "string", "day": "timestamp"}
_PREDICTION_SCHEMA: Schema = {
    **_REPORT_DAY_SCHEMA,
    "generated_at": "timestamp",
    "record_id": "bigint",
    "latest_candle_time": "timestamp",
    "prediction": "string",
}
_COUNTS_SCHEMA: Schema = dict.fromkeys(outcomes.OUTCOME_COUNT_AGGS, "bigint")


class ScoreStore:
    """Scores rolled up from outcome counts per report day, so a change recomputes only the affected days."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.bars = BarStore(spark, path)
        self.predictions = Table(
            spark, f"{path}/predictions", _PREDICTION_SCHEMA, sort_by=["day"]
        )
        daily_counts_schema = {
            **_REPORT_DAY_SCHEMA,
            **_COUNTS_SCHEMA,
            "last_settled_at": "timestamp",
        }
        self.tallies = Table(
            spark,
            f"{path}/daily_tallies",
            daily_counts_schema,
            list(_REPORT_DAY_SCHEMA),
        )
        score_schema = {
            **_COUNTS_SCHEMA,
            "accuracy": "double",
            "last_settled_at": "timestamp",
        }
        self.scores = SymbolTable(spark, f"{path}/scores", score_schema)

    def merge(self, records_df: DataFrame, bars_df: DataFrame, label: str) -> None:
        """Store valid records and bar versions, and update the scores of the affected symbols."""
        if self.scores.has(label):
            return
        new_records_df = self.predictions.add(
            extend(records_df, day=clock.utc_day_start("generated_at")), label
        )
        affected_days_df = new_records_df.select(*_REPORT_DAY_SCHEMA).union(
            self._resting_on(self.bars.merge(bars_df, label))
        )
        changed_df = self.tallies.add(self._settled(affected_days_df), label)
        totals_df = summarise(
            self.tallies.lookup(changed_df.select("symbol")),
            ["symbol"],
            **{name: f"sum({name})" for name in _COUNTS_SCHEMA},
            accuracy="try_divide(sum(n_hits), sum(n_settled))",
            last_settled_at="max(last_settled_at)",
        )
        self.scores.refresh(changed_df, totals_df, label)

    def _resting_on(self, changed_days_df: DataFrame) -> DataFrame:
        """Return the report days with a prediction whose reference bar or next bar may have changed."""
        spans = self.bars.affected(changed_days_df).selectExpr(
            "symbol", "redo_from AS since"
        )
        reference_bars_df = self.predictions.read().selectExpr(
            *_REPORT_DAY_SCHEMA, "latest_candle_time AS open_time"
        )
        return filter_to_spans(reference_bars_df, spans).select(*_REPORT_DAY_SCHEMA)

    def _settled(self, days_df: DataFrame) -> DataFrame:
        """Recompute outcome counts for the given report days, marking days with no predictions left as deleted."""
        records_df = checkpoint(self.predictions.lookup(days_df, "day"))
        bars = self.bars.series(
            summarise(records_df, ["symbol"], since="min(latest_candle_time)"),
            ["close"],
        )
        outcomes_df = outcomes.join_outcomes(
            outcomes.get_current_predictions(records_df, "day"), bars
        )
        daily_counts_df = summarise(
            outcomes_df,
            _REPORT_DAY_SCHEMA,
            **outcomes.OUTCOME_COUNT_AGGS,
            last_settled_at="max(IF(is_hit IS NULL, NULL, generated_at))",
        )
        all_days_df = (
            records_df.select(*_REPORT_DAY_SCHEMA)
            .distinct()
            .join(daily_counts_df, list(_REPORT_DAY_SCHEMA), "left")
        )
        return all_days_df.selectExpr("*", f"n_predictions IS NULL AS {DELETED_COL}")
