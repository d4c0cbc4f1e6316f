"""Exchange bars: deduplication, lookback filtering and series summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wickline import runtime
from wickline.functions import clock
from wickline.functions.columns import extend, summarise
from wickline.functions.numeric import finite_or_null, relative_change
from wickline.operators.rolling import WindowTerms, with_formulas
from wickline.operators.series import PRECEDING_FRAME, Series, over
from wickline.sources.settings import (
    DEFAULT_MIN_REQUIRED,
    DEFAULT_MINUTES,
    DEFAULT_TOTAL_CANDLES,
    MIN_CANDLES,
    with_settings,
)
from wickline.sources.tables import CANDLE_SCHEMA, CANDLE_FEED

BAR_VALUE_COLUMNS = tuple(name for name in CANDLE_SCHEMA if name != "open_time")
HAS_PRICES = (
    "open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL"
)
BAR_END = clock.add_micros("close_time", clock.MILLISECOND)
BAR_STATUS = f"""CASE
    WHEN NOT ({HAS_PRICES}) THEN 'missing_price'
    WHEN least(open, high, low, close) <= 0 THEN 'bad_price'
    WHEN high < greatest(open, close, low) OR low > least(open, close) THEN 'bad_range'
    WHEN volume IS NULL OR volume < 0 THEN 'bad_volume'
    ELSE 'ok' END"""


def deduplicate_bars(
    feed: DataFrame, version: str = "candle_id", **extra: str
) -> DataFrame:
    """Keep the row with the highest `version` per symbol and open time, replacing non-finite values with null."""
    value_aggs = {
        name: f"max_by({finite_or_null(name) if CANDLE_SCHEMA[name] == 'double' else name}, {version})"
        for name in BAR_VALUE_COLUMNS
    }
    return summarise(
        feed,
        ["symbol", "open_time"],
        **{version: f"max({version})"},
        **value_aggs,
        **extra,
    )


def priced_bars(feed: DataFrame, version: str = "candle_id", **extra: str) -> DataFrame:
    """Deduplicate bars and drop those missing an OHLC price, without falling back to an older version."""
    return deduplicate_bars(feed, version, **extra).where(HAS_PRICES)


def build_bar_series(
    feed: DataFrame, columns: Sequence[str] = BAR_VALUE_COLUMNS
) -> Series:
    """Build a time-ordered series of priced bars per symbol with the given columns. Gaps are not filled."""
    return Series.of(feed).transform(priced_bars).select(*columns)


def read_bars(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = BAR_VALUE_COLUMNS
) -> Series:
    """Read the exchange feed in `data_dir` as a bar series."""
    return build_bar_series(CANDLE_FEED.read(spark, data_dir), columns)


def compute_lookback_spans(daily_counts_df: DataFrame, **extra: str) -> DataFrame:
    """Compute the time range covering each symbol's latest `wanted` bars from its `bars` count per `day`.

    `since` is the first required day and `n_older` counts the bars before it. The window runs over one row
    per day, which avoids sorting a long series to find its latest bars.
    """
    newer_count_expr = (
        f"coalesce(sum(bars) {over(['symbol'], ['day DESC'], PRECEDING_FRAME)}, 0)"
    )
    days_df = daily_counts_df.selectExpr("*", f"{newer_count_expr} < wanted AS needed")
    return summarise(
        days_df,
        ["symbol"],
        since="min(IF(needed, day, NULL))",
        n_older="sum(IF(needed, 0, bars))",
        **extra,
    )


def filter_to_spans(
    df: DataFrame, spans: DataFrame, time_col: str = "open_time"
) -> DataFrame:
    """Inner join `spans` on symbol and keep the rows where `time_col` is at or after `since`.

    The earliest `since` is also applied as a literal filter to enable predicate pushdown.
    """
    checkpointed_spans = runtime.checkpoint_with_metrics(
        spans, earliest="coalesce(unix_micros(min(since)), 0)"
    )
    recent_df = df.where(
        f"{time_col} >= timestamp_micros({checkpointed_spans.figures['earliest']})"
    )
    return runtime.size_aware_join(
        recent_df, checkpointed_spans, ["symbol"], "inner", [time_col]
    ).where(f"{time_col} >= since")


def with_required_bar_count(symbols_df: DataFrame, settings_df: DataFrame) -> DataFrame:
    """Add `wanted`, the number of latest bars that `select_recent_bars` requires for each symbol."""
    configured_df = with_settings(symbols_df, settings_df)
    return configured_df.selectExpr(
        *symbols_df.columns, f"greatest(total_candles, {MIN_CANDLES}) AS wanted"
    )


def select_recent_bars(bars: Series, settings_df: DataFrame) -> Series:
    """Return the latest `total_candles` bars, numbered by `bar_index`, per symbol with at least `MIN_CANDLES`."""

    def drop_old_days(df: DataFrame) -> DataFrame:
        daily_counts_df = summarise(
            extend(df, day=clock.utc_day_start("open_time")),
            ["symbol", "day"],
            bars="count(*)",
        )
        return filter_to_spans(
            df,
            compute_lookback_spans(
                with_required_bar_count(daily_counts_df, settings_df)
            ),
        ).select(*df.columns)

    pruned_bars = bars.shorten_split(drop_old_days).join(
        settings_df.select("symbol", "total_candles")
    )
    latest_bars = pruned_bars.newest(
        f"coalesce(total_candles, {DEFAULT_TOTAL_CANDLES})", "bar_index", "n_seen"
    )
    return latest_bars.where(f"n_seen >= {MIN_CANDLES}")


def summarise_coverage(bars: Series) -> DataFrame:
    """Return each symbol's bar count, time range, first and most frequent interval in minutes, and coverage status."""

    def step_formulas(terms: WindowTerms) -> dict[str, str]:
        return {
            "step": clock.elapsed("open_time", terms.lead("open_time"), clock.MINUTE)
        }

    step_stats = with_formulas(bars, step_formulas).transform(
        summarise,
        ["symbol", "step"],
        bars="count(*)",
        earliest="min(open_time)",
        latest="max(open_time)",
    )
    return step_stats.summarise(
        n_bars="sum(bars)",
        first_open_time="min(earliest)",
        last_open_time="max(latest)",
        interval_minutes=f"coalesce(min_by(step, earliest), {DEFAULT_MINUTES})",
        usual_minutes="min_by(step, struct(-bars, step)) FILTER (WHERE step IS NOT NULL)",
        status=f"""CASE
            WHEN sum(bars) < {MIN_CANDLES} THEN 'too_short'
            WHEN sum(bars) < {DEFAULT_MIN_REQUIRED} THEN 'thin'
            ELSE 'enough' END""",
    )


def find_gaps(bars: Series) -> DataFrame:
    """Return one row per time gap between consecutive bars."""

    def gap_formulas(terms: WindowTerms) -> dict[str, str]:
        return {
            "gap_start": BAR_END,
            "gap_end": terms.lead("open_time"),
            "price_jump": relative_change(terms.lead("open"), "close"),
        }

    width_expr = clock.micros_between("open_time", "gap_start")
    missing_expr = f"IF({width_expr} > 0, {clock.micros_between('gap_start', 'gap_end')} div {width_expr}, NULL)"
    gaps = with_formulas(bars, gap_formulas).where("gap_end > gap_start")
    return gaps.rows(
        "symbol",
        "open_time",
        "gap_start",
        "gap_end",
        f"{missing_expr} AS missing_bars",
        "price_jump",
    )


def roll_up(bars: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Aggregate bars into candles of each width in minutes, excluding bars that cross a bucket boundary."""
    bucket_expr = clock.bucket_start("bar_time", "candle_minutes")
    exploded_df = bars.withColumnRenamed("open_time", "bar_time").selectExpr(
        "*", f"explode(array({', '.join(map(str, widths))})) AS candle_minutes"
    )
    contained_df = exploded_df.where(
        f"{bucket_expr} = {clock.bucket_start('close_time', 'candle_minutes')}"
    )
    sum_columns = ("volume", "num_trades", "taker_buy_base", "taker_buy_quote")
    candles_df = summarise(
        extend(contained_df, open_time=bucket_expr),
        ["symbol", "candle_minutes", "open_time"],
        open="min_by(open, bar_time)",
        high="max(high)",
        low="min(low)",
        close="max_by(close, bar_time)",
        **{name: f"try_sum(coalesce({name}, 0))" for name in sum_columns},
        n_bars="count(*)",
    )
    result_df = extend(
        candles_df, close_time=clock.bucket_close("open_time", "candle_minutes")
    )
    return result_df.select("symbol", "candle_minutes", *CANDLE_SCHEMA, "n_bars")
