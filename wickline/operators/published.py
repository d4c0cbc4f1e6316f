"""Queries over published records: latest predictions, consistency checks and point-in-time views."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from wickline import runtime
from wickline.functions import clock, display
from wickline.functions.columns import deduplicate_by_rank, alias_expressions
from wickline.functions.numeric import relative_change
from wickline.operators.rolling import WindowTerms, with_formulas
from wickline.operators.series import Series
from wickline.sources.quotes import get_latest_quotes

# Rounding tolerances for comparing a record's confidence and accuracy with the recomputed values.
_CONFIDENCE_TOLERANCE = 0.015
_ACCURACY_TOLERANCE = 0.00011


def get_latest_records(records: DataFrame, count: str = "count(*)") -> DataFrame:
    """Return each symbol's most recently generated record and `n_records`, breaking ties by highest `record_id`."""
    return deduplicate_by_rank(
        records, ["symbol"], "struct(generated_at, record_id)", n_records=count
    )


def check_consistency(records: DataFrame) -> DataFrame:
    """Flag fields that contradict a record's probability or fold accuracies. A flag is null if an input is missing."""
    fold_mean = """IF(size(walk_forward_folds) = 0, 0.5D,
        try_divide(aggregate(walk_forward_folds, 0D, (total, fold) -> total + fold), size(walk_forward_folds)))"""
    flags = {
        "bad_probability": "probability_up < 0 OR probability_up > 1",
        "bad_direction": """CASE
            WHEN probability_up > 0.5 THEN prediction != 'up'
            WHEN probability_up < 0.5 THEN prediction != 'down'
            WHEN probability_up = 0.5 THEN prediction NOT IN ('up', 'down') END""",
        "bad_confidence": f"abs(confidence_pct - {display.confidence('probability_up')}) > {_CONFIDENCE_TOLERANCE}",
        "bad_accuracy": f"abs(walk_forward_accuracy - {fold_mean}) > {_ACCURACY_TOLERANCE}",
    }
    flagged = records.selectExpr("record_id", "symbol", *alias_expressions(flags))
    return flagged.selectExpr("*", f"({' OR '.join(flags)}) IS FALSE AS is_consistent")


def find_reporting_gaps(records: DataFrame, as_of: datetime) -> DataFrame:
    """Find gaps of more than two hours without a new report. An ongoing gap ends at `as_of`."""

    def build_gap_formulas(terms: WindowTerms) -> dict[str, str]:
        next_report_time = terms.lead("gap_start")
        return {
            "gap_end": f"coalesce({next_report_time}, {clock.timestamp_literal(as_of)})",
            "is_ongoing": f"{next_report_time} IS NULL",
        }

    reports = runtime.checkpoint(
        records.selectExpr("symbol", "generated_at AS gap_start")
    )
    report_times = Series.of(reports, order=["gap_start"]).transform(
        lambda df: df.distinct()
    )
    gaps = with_formulas(report_times, build_gap_formulas).where(
        f"{clock.micros_between('gap_start', 'gap_end')} > {2 * clock.HOUR}"
    )
    return gaps.rows(
        "symbol",
        "gap_start",
        "gap_end",
        f"{clock.elapsed('gap_start', 'gap_end', clock.MINUTE)} AS gap_minutes",
        f"{clock.elapsed('gap_start', 'gap_end', clock.HOUR)} - 1 AS missed_runs",
        "is_ongoing",
    )


def build_dashboard(
    records: DataFrame, quotes: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Build the formatted display fields for each symbol. The prediction is shown even if there is no quote."""
    prices = watchlist.select("symbol", "asset").join(
        get_latest_quotes(quotes), "asset"
    )
    return (
        get_latest_records(records)
        .join(prices, "symbol", "left")
        .selectExpr(
            "symbol",
            f"{display.price_text('usd')} AS price_text",
            f"{display.change_text('usd_24h_change')} AS change_text",
            "upper(prediction) AS direction_text",
            "prediction <=> 'up' AS is_up",
            "confidence_pct",
            f"{display.format_percent('probability_up')} AS probability_text",
            f"{display.format_percent('walk_forward_accuracy')} AS accuracy_text",
            "`interval`",
            f"{clock.format_utc('generated_at')} AS updated_text",
            "disclaimer",
        )
    )


def join_predictions_as_of(
    quotes: DataFrame, records: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """As-of join each quote for a watchlist symbol to the latest report available when it was fetched.

    Quotes and publications are unioned into one timeline per symbol, publications first on a tie, so the
    cost grows with the sum of their row counts rather than the product.
    """
    symbol_lookup = runtime.checkpoint_with_metrics(watchlist.select("symbol", "asset"))
    quote_events = runtime.size_aware_join(
        quotes, symbol_lookup, ["asset"], "inner", ["quote_id"]
    ).selectExpr(
        "symbol", "fetched_at AS moment", "true AS is_quote", "quote_id AS id", "usd"
    )
    report_events = records.selectExpr(
        "symbol",
        "published_at AS moment",
        "false AS is_quote",
        "record_id AS id",
        "struct(generated_at, record_id, prediction, latest_close_price) AS report",
    )
    events = runtime.checkpoint(
        quote_events.unionByName(report_events, allowMissingColumns=True)
    )
    timeline = Series.of(events, order=["moment", "is_quote", "id"]).with_earlier_max(
        in_force="report"
    )
    return timeline.where("is_quote").rows(
        "id AS quote_id",
        "symbol",
        "moment AS fetched_at",
        "usd",
        "in_force.record_id",
        "in_force.generated_at",
        "in_force.prediction",
        f"{clock.elapsed('in_force.generated_at', 'moment', clock.SECOND)} AS age_seconds",
        f"{relative_change('usd', 'in_force.latest_close_price')} AS price_move",
    )


def find_new_alerts(records: DataFrame, last_alerts: DataFrame) -> DataFrame:
    """Return records generated later than their symbol's last alert and all of its previously published records."""
    columns = (
        "record_id",
        "symbol",
        "published_at",
        "generated_at",
        "prediction",
        "confidence_pct",
    )
    events = records.selectExpr(*columns, "true AS is_new").unionByName(
        last_alerts.selectExpr(*columns, "false AS is_new")
    )
    # When reports tie on `generated_at`, the first to arrive raised the alert, so earlier arrivals rank higher.
    rank_key = "struct(generated_at, NOT is_new, -unix_micros(published_at), ~record_id, prediction)"
    timeline = Series.of(
        events, order=["is_new", "published_at", "record_id"]
    ).with_earlier_max(previous=rank_key)
    direction_changed = """(prediction = 'up' AND previous.prediction = 'down')
        OR (prediction = 'down' AND previous.prediction = 'up')"""
    new_alerts = timeline.where(
        "is_new AND (previous IS NULL OR generated_at > previous.generated_at)"
    )
    return new_alerts.rows(
        *columns,
        "previous.prediction AS previous_prediction",
        f"({direction_changed}) IS TRUE AS is_flip",
    )
