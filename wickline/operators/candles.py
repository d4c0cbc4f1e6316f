"""Resample ticks into candles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wickline import runtime
from wickline.functions import clock
from wickline.functions.columns import extend, summarise
from wickline.functions.numeric import relative_change
from wickline.operators.bars import BAR_END, priced_bars
from wickline.operators.rolling import with_formulas
from wickline.operators.series import Series
from wickline.operators.ticks import first_ticks
from wickline.sources.settings import default_unlisted
from wickline.sources.tables import CANDLE_SCHEMA

PRICE_COLUMNS = ("open", "high", "low", "close")
OHLCV = (*PRICE_COLUMNS, "volume")

_TICK_PRICE_AGGS = {
    "open": "min_by(price, IF(price IS NULL, NULL, ts))",
    "high": "max(price)",
    "low": "min(price)",
    "close": "max_by(price, IF(price IS NULL, NULL, ts))",
}
_TICK_VOLUME_AGG = "sum(coalesce(volume, 0))"


def aggregate_tick_buckets(
    ticks: DataFrame,
    minutes: int | str,
    keys: Sequence[str] = ("symbol",),
    origin: str = clock.EPOCH,
    **extra: str,
) -> DataFrame:
    """Compute OHLCV, `n_ticks` and `extra` aggregates per non-empty bucket, even if all its prices are null."""
    bucketed_df = ticks.selectExpr(
        "*", f"{clock.bucket_start('ts', minutes, origin)} AS open_time"
    )
    return summarise(
        bucketed_df,
        [*keys, "open_time"],
        **_TICK_PRICE_AGGS,
        volume=_TICK_VOLUME_AGG,
        n_ticks="count(*)",
        **extra,
    )


def _buckets_to_candles(buckets_df: DataFrame, close_time_expr: str) -> DataFrame:
    """Convert priced buckets to candles. Ticks have no trade data, so taker buys are set to half the volume."""
    return buckets_df.where("close IS NOT NULL").selectExpr(
        "*",
        f"{close_time_expr} AS close_time",
        "0L AS num_trades",
        "volume / 2 AS taker_buy_base",
        "volume / 2 * close AS taker_buy_quote",
    )


def resample(
    ticks: DataFrame,
    minutes: int | str,
    keys: Sequence[str] = ("symbol",),
    origin: str = clock.EPOCH,
    **extra: str,
) -> DataFrame:
    """Return the ten candle columns, `n_ticks` and `extra` aggregates for every bucket with a price.

    `minutes` and `origin` may be columns, which lets each series have its own width; a width column must
    be included in `keys`. Ticks with a null price still contribute their volume.
    """
    return _buckets_to_candles(
        aggregate_tick_buckets(ticks, minutes, keys, origin, **extra),
        clock.bucket_close("open_time", minutes),
    )


def resample_ticks(ticks: Series, minutes: int) -> Series:
    """Resample each series into candles of width `minutes`, which must divide a day evenly."""
    require_day_divisors([minutes])
    return ticks.transform(resample, minutes, ticks.keys).arranged(order=["open_time"])


def resample_to_requested_interval(ticks: Series, settings_df: DataFrame) -> Series:
    """Resample each symbol to its configured width, with buckets aligned to midnight on the day of its first tick."""
    configured = (
        ticks.select("price", "volume")
        .join(settings_df)
        .transform(default_unlisted)
        .where("is_valid")
    )
    with_first_ts = configured.extend(candle_minutes="requested_minutes").with_totals(
        first_ts="min(ts)"
    )
    candles = with_first_ts.transform(
        resample,
        "candle_minutes",
        ["symbol", "candle_minutes"],
        clock.utc_day_start("first_ts"),
    )
    return candles.arranged(order=["open_time"])


def resample_to_timeframes(ticks: Series, widths: Sequence[int]) -> Series:
    """Return one series per symbol and `candle_minutes`. Ticks are read once and rolled up from the smallest width."""
    require_day_divisors(widths)
    if any(width % min(widths) for width in widths):
        raise ValueError(
            f"Every width must be a multiple of the narrowest: {list(widths)}."
        )
    keys = [*ticks.keys, "candle_minutes"]

    def aggregate_timeframes(df: DataFrame) -> DataFrame:
        base_buckets_df = aggregate_tick_buckets(
            df, min(widths), ticks.keys
        ).selectExpr(
            "*",
            "IF(close IS NULL, NULL, open_time) AS priced_at",
            f"explode(array({', '.join(map(str, widths))})) AS candle_minutes",
        )
        rolled_up_df = summarise(
            extend(
                base_buckets_df,
                open_time=clock.bucket_start("open_time", "candle_minutes"),
            ),
            [*keys, "open_time"],
            open="min_by(open, priced_at)",
            high="max(high)",
            low="min(low)",
            close="max_by(close, priced_at)",
            volume="sum(volume)",
            n_ticks="sum(n_ticks)",
        )
        return _buckets_to_candles(
            rolled_up_df, clock.bucket_close("open_time", "candle_minutes")
        )

    return ticks.transform(aggregate_timeframes).arranged(keys, ["open_time"])


def require_day_divisors(widths: Sequence[int]) -> None:
    """Validate that each width divides a day evenly, so buckets are the same with any midnight as the origin."""
    if any(width < 1 or 1440 % width for width in widths):
        raise ValueError(
            f"Each width must divide the 1440 minutes of a day: {list(widths)}."
        )


def compute_resampling_errors(bar_feed: DataFrame, tick_feed: DataFrame) -> DataFrame:
    """For each exchange bar, compute the relative OHLC errors of the candle resampled from its ticks.

    The range join is rewritten as an equi-join on time bins. Each bar is assigned to the one or two bins it
    overlaps, using the smallest power-of-two bin size at least as wide as the bar. Each tick is assigned to one
    bin per bin size used by its symbol. Ticks outside the bars' time range are dropped before the shuffle.
    """
    bin_bits_expr = f"int(ceil(log2(greatest({clock.micros_between('open_time', 'close_time')}, 0) + 1)))"
    to_bin = "shiftright(unix_micros({}), grid)".format
    bin_sizes_df = summarise(
        extend(bar_feed, grid=bin_bits_expr),
        ["symbol", "grid"],
        since="min(open_time)",
        until="max(close_time)",
    )
    candidates_df = runtime.size_aware_join(
        tick_feed,
        runtime.checkpoint_with_metrics(bin_sizes_df),
        ["symbol"],
        "inner",
        ["tick_id"],
    )
    ticks_df = first_ticks(
        candidates_df.where("ts BETWEEN since AND until"), ["symbol", "grid"]
    ).where("price IS NOT NULL")
    bars_df = extend(
        priced_bars(bar_feed).where("close_time >= open_time"), grid=bin_bits_expr
    ).selectExpr(
        "*", f"explode(sequence({to_bin('open_time')}, {to_bin('close_time')})) AS cell"
    )
    joined_df = extend(ticks_df.drop("volume"), cell=to_bin("ts")).join(
        bars_df, ["symbol", "grid", "cell"]
    )
    return summarise(
        joined_df.where("ts BETWEEN open_time AND close_time"),
        ["symbol", "open_time"],
        n_ticks="count(*)",
        **{
            f"{name}_error": relative_change(sql, f"max({name})")
            for name, sql in _TICK_PRICE_AGGS.items()
        },
    )


def fill_gaps_from_ticks(bars: Series, tick_feed: DataFrame) -> DataFrame:
    """Fill gaps in the exchange bars with candles resampled from ticks, tagging each row with its `source`.

    Each gap is split into as many whole buckets of the preceding bar's width as fit; the gap after the last bar
    is unbounded. Gaps and ticks are unioned into one timeline per symbol, so the cost scales with their combined
    row count regardless of gap duration.
    """
    bars = runtime.checkpoint(
        with_formulas(bars, lambda terms: {"next_open": terms.lead("open_time")}).rows()
    )
    with_width_df = extend(
        extend(bars, ts=BAR_END), width=clock.micros_between("open_time", "ts")
    )
    fillable_df = with_width_df.where(
        f"width > 0 AND ({clock.micros_between('ts', 'next_open')} >= width) IS NOT FALSE"
    )
    gaps_df = fillable_df.selectExpr(
        "symbol", "ts", "struct(ts AS start, width, next_open) AS opened"
    )
    # Gap rows have a null tick_id, so they sort before ticks with the same timestamp.
    events_df = (
        tick_feed.where("ts IS NOT NULL")
        .drop("received_at")
        .unionByName(gaps_df, allowMissingColumns=True)
    )
    timeline = Series.of(events_df, order=["ts", "tick_id"]).with_earlier_max(
        hole="opened"
    )

    def build_gap_candles(df: DataFrame) -> DataFrame:
        start_expr = clock.add_micros(
            "ts", f"-pmod({clock.micros_between('hole.start', 'ts')}, hole.width)"
        )
        bucketed_df = extend(
            extend(df, open_time=start_expr),
            bucket_end=clock.add_micros("open_time", "hole.width"),
        )
        gap_ticks_df = bucketed_df.where(
            "tick_id IS NOT NULL AND hole IS NOT NULL AND (bucket_end <= hole.next_open) IS NOT FALSE"
        )
        keys = ["symbol", "open_time", "bucket_end"]
        buckets_df = summarise(
            first_ticks(gap_ticks_df, keys),
            keys,
            **_TICK_PRICE_AGGS,
            volume=_TICK_VOLUME_AGG,
        )
        return _buckets_to_candles(
            buckets_df, clock.add_micros("bucket_end", -clock.MILLISECOND)
        )

    gap_candles_df = timeline.transform(build_gap_candles).rows(
        "symbol", *CANDLE_SCHEMA, "'ticks' AS source"
    )
    return bars.selectExpr(
        "symbol", *CANDLE_SCHEMA, "'exchange' AS source"
    ).unionByName(gap_candles_df)
