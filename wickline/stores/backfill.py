"""Daily prediction history, updated incrementally for late-arriving and revised bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickline import runtime
from wickline.functions import clock
from wickline.functions.columns import extend, summarise
from wickline.models.backfill import DAILY_PREDICTION_SCHEMA, compute_daily_predictions
from wickline.operators import indicators
from wickline.operators.bars import filter_to_spans
from wickline.operators.features import (
    FEATURE_INPUTS,
    MODEL_ROW_SCHEMA,
    compute_features,
)
from wickline.operators.rolling import with_formulas
from wickline.operators.series import Series, over
from wickline.stores.table import DELETED_COL, Table

_DATE_KEY = ["symbol", "model_date"]


class BackfillStore:
    """Prediction history with change detection. `dates` holds each processed date's cumulative bar count and checksum.

    Inserting, revising or deleting a bar changes these values from its own date onward, or from the date of the
    bar whose label it determines. Those are exactly the dates whose predictions it can affect.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.history = Table(
            spark,
            f"{path}/history",
            DAILY_PREDICTION_SCHEMA,
            ["symbol", "open_time"],
            ["open_time"],
        )
        schema = {
            "symbol": "string",
            "model_date": "date",
            "n_bars": "bigint",
            "checksum": "bigint",
        }
        self.dates = Table(spark, f"{path}/dates", schema, _DATE_KEY)

    def update(self, bars: Series, num_stages: int) -> None:
        """Backfill new or changed dates in `num_stages` date ranges of similar size, oldest first."""
        processed_df = self.dates.read().selectExpr(
            *_DATE_KEY, "struct(n_bars, checksum) AS done"
        )
        quantiles = ", ".join(
            f"{stage / num_stages}D" for stage in range(1, num_stages + 1)
        )
        pending = runtime.checkpoint_with_metrics(
            _compute_cumulative_checksums(bars)
            .join(processed_df, _DATE_KEY, "full")
            .where("NOT done <=> struct(n_bars, checksum)"),
            last_days=f"percentile(unix_date(model_date), array({quantiles}))",
            n_redone="count(done)",
        )
        if pending.figures["n_redone"]:
            self.dates.add(
                extend(pending.rows.where("done IS NOT NULL"), **{DELETED_COL: "true"})
            )
        affected_bars = bars.join(pending.rows.select("symbol").distinct(), "inner")
        features = (
            compute_features(affected_bars).select(*MODEL_ROW_SCHEMA).checkpoint()
        )
        remaining_df = pending.rows
        for last_day in sorted(
            {int(day) for day in pending.figures["last_days"] or []}
        ):
            self._redo(
                features,
                remaining_df.where(f"unix_date(model_date) <= {last_day}"),
                last_day,
            )
            remaining_df = remaining_df.where(f"unix_date(model_date) > {last_day}")

    def _redo(self, features: Series, dates_df: DataFrame, last_day: int) -> None:
        spans = summarise(
            dates_df,
            ["symbol"],
            since=f"timestamp_micros(unix_date(min(model_date)) * {clock.DAY})",
        )
        stage_filter = f"open_time < timestamp_micros({(last_day + 1) * clock.DAY})"
        predictions_df = compute_daily_predictions(
            features.where(stage_filter).join(spans, "inner"), "open_time >= since"
        )
        self.history.refresh(
            self.history.read_narrowed(
                lambda df: filter_to_spans(df.where(stage_filter), spans)
            ),
            predictions_df,
        )
        self.dates.add(extend(dates_df, **{DELETED_COL: "n_bars IS NULL"}))


def _compute_cumulative_checksums(bars: Series) -> DataFrame:
    labelled = with_formulas(bars, indicators.next_bar).extend(
        model_date=clock.utc_date("open_time")
    )
    hash_inputs = ", ".join(
        ["open_time", *FEATURE_INPUTS, "volume IS NULL", "target_up", "label_known"]
    )
    daily_stats = labelled.transform(
        summarise,
        _DATE_KEY,
        n_bars="count(*)",
        checksum=f"bit_xor(xxhash64({hash_inputs}))",
    )
    window = over(["symbol"], ["model_date"])
    return daily_stats.rows(
        *_DATE_KEY,
        f"sum(n_bars) {window} AS n_bars",
        f"bit_xor(checksum) {window} AS checksum",
    )
