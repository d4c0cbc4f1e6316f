"""Deduplication, cleaning and data quality metrics for the raw tick feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wickline.functions import clock
from wickline.functions.columns import extend, summarise
from wickline.functions.numeric import finite_or_null, floor_div, is_finite
from wickline.operators.rolling import WindowTerms, with_formulas
from wickline.operators.series import Series

_LATE_THRESHOLD = 15 * clock.MINUTE


def first_ticks(
    feed: DataFrame,
    keys: Sequence[str] = ("symbol",),
    rank: str = "tick_id",
    **extra: str,
) -> DataFrame:
    """Deduplicate ticks by `keys` and timestamp, taking all tick fields from the row with the lowest `rank`.

    Rows with a null timestamp are dropped, and NaN or infinite values become null.
    """
    return summarise(
        feed.where("ts IS NOT NULL"),
        [*keys, "ts"],
        tick_id=f"min_by(tick_id, {rank})",
        price=f"min_by({finite_or_null('price')}, {rank})",
        volume=f"min_by({finite_or_null('volume')}, {rank})",
        **extra,
    )


def build_tick_series(feed: DataFrame, **extra: str) -> Series:
    """Build a deduplicated, time-ordered tick series per symbol, with `extra` aggregates over each tick's raw rows."""
    return Series.of(feed, order=["ts"]).transform(first_ticks, **extra)


def summarise_feed_health(feed: DataFrame) -> DataFrame:
    """Count duplicate, invalid and late rows per symbol and arrival date."""
    return Series.of(feed, order=["ts"]).transform(_aggregate_daily_health).rows()


def _aggregate_daily_health(feed: DataFrame) -> DataFrame:
    annotated_df = feed.selectExpr(
        "symbol",
        "ts",
        "tick_id",
        f"{clock.utc_date('received_at')} AS received_date",
        f"{clock.micros_between('ts', 'received_at')} AS delay",
        f"({is_finite('price')}) IS TRUE AS priced",
    )
    messages_df = summarise(annotated_df, annotated_df.columns, copies="count(*)")
    # Pre-aggregate so the window below sees one row per tick and arrival date, however many duplicates there are.
    candidates_df = summarise(
        messages_df,
        ["symbol", "ts", "received_date"],
        copies="sum(copies)",
        messages="count(*)",
        late=f"count_if(delay > {_LATE_THRESHOLD})",
        delay="max(delay)",
        first_id="min(tick_id)",
        priced="min_by(priced, tick_id)",
    )
    flagged_df = extend(
        candidates_df,
        wins="ts IS NOT NULL AND first_id = min(first_id) OVER (PARTITION BY symbol, ts)",
    )
    return summarise(
        flagged_df,
        ["symbol", "received_date"],
        n_rows="sum(copies)",
        n_redelivered="sum(copies - messages)",
        n_no_time="sum(IF(ts IS NULL, messages, 0))",
        n_superseded="sum(IF(ts IS NULL, 0, messages - int(wins)))",
        n_no_price="count_if(wins AND NOT priced)",
        n_good="count_if(wins AND priced)",
        n_late="sum(late)",
        max_delay_ms=floor_div("max(delay)", clock.MILLISECOND),
    )


def compute_timing_quantiles(feed: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Compute approximate quantiles of tick spacing and arrival delay per symbol, with rank error `1 / accuracy`."""

    def build_timing_formulas(terms: WindowTerms) -> dict[str, str]:
        return {
            "spacing": f"{clock.micros_between(terms.lag('ts'), 'ts')} / {clock.MILLISECOND}",
            "delay": f"{clock.micros_between('ts', 'received_at')} / {clock.MILLISECOND}",
        }

    ticks = build_tick_series(feed, received_at="min_by(received_at, tick_id)").select(
        "received_at"
    )
    quantiles_df = with_formulas(ticks, build_timing_formulas).summarise(
        n_ticks="count(*)",
        spacing=f"percentile_approx(spacing, array(0.5, 0.95), {accuracy})",
        delay=f"percentile_approx(delay, array(0.5, 0.99), {accuracy})",
    )
    return quantiles_df.selectExpr(
        "symbol",
        "n_ticks",
        "spacing[0] AS spacing_p50",
        "spacing[1] AS spacing_p95",
        "delay[0] AS delay_p50",
        "delay[1] AS delay_p99",
    )


def detect_spikes(ticks: Series, factor: float) -> DataFrame:
    """Return ticks priced above or below both adjacent non-null prices by a ratio greater than `factor`.

    A real level shift persists, so it differs from only one neighbour. `ratio` is the price divided by the
    neighbouring price that is closer in value.
    """
    if factor <= 1:
        raise ValueError(f"A spike's factor must be above 1, not {factor}.")

    def build_neighbour_formulas(terms: WindowTerms) -> dict[str, str]:
        return {"previous_price": terms.lag("price"), "next_price": terms.lead("price")}

    neighbour_max = "greatest(previous_price, next_price)"
    neighbour_min = "least(previous_price, next_price)"
    with_neighbours = with_formulas(
        ticks.select("tick_id", "price").where("price IS NOT NULL"),
        build_neighbour_formulas,
    )
    candidates = with_neighbours.where("previous_price > 0 AND next_price > 0")
    spikes = candidates.where(
        f"price > {factor!r}D * {neighbour_max} OR {factor!r}D * price < {neighbour_min}"
    )
    return spikes.extend(
        ratio=f"try_divide(price, IF(price > {neighbour_max}, {neighbour_max}, {neighbour_min}))"
    ).rows()
