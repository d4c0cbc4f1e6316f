"""Technical indicator definitions for `rolling.with_formulas`. Only `next_bar` looks ahead.

Override the default periods with `functools.partial`, as in `with_formulas(bars, partial(rsi, period=21))`.
"""

from __future__ import annotations

from collections.abc import Sequence

from wickline.functions import clock
from wickline.functions.numeric import relative_change
from wickline.operators.rolling import WindowTerms, ema_decay


def returns(
    terms: WindowTerms, periods: Sequence[int] = (1, 3, 6, 12)
) -> dict[str, str]:
    """Compute the close-to-close return over each period, measured in bars."""
    return {
        f"ret_{period}": relative_change("close", terms.lag("close", period))
        for period in periods
    }


def sma_distance(
    terms: WindowTerms, periods: Sequence[int] = (5, 10, 20, 50)
) -> dict[str, str]:
    """Compute the relative distance of the close from its simple moving averages."""
    return {
        f"dist_sma_{period}": relative_change("close", terms.mean("close", period))
        for period in periods
    }


def ema_distance(terms: WindowTerms, spans: Sequence[int] = (12, 26)) -> dict[str, str]:
    """Compute exponential moving averages and the close's relative distance from them."""
    gaps = {span: terms.ema_gap(span) for span in spans}
    return {
        **{f"ema_{span}": f"close - {gap}" for span, gap in gaps.items()},
        **{
            f"dist_ema_{span}": f"try_divide({gap}, close - {gap})"
            for span, gap in gaps.items()
        },
    }


def rsi(terms: WindowTerms, period: int = 14) -> dict[str, str]:
    """Compute RSI from simple averages of gains and losses; 50 during warm-up or when there are no losses."""
    change = f"(close - {terms.lag('close')})"
    gains = terms.total(f"IF({change} < 0, 0D, {change})", period)
    losses = terms.total(f"IF({change} > 0, 0D, -{change})", period)
    return {
        f"rsi_{period}": f"IF({losses} > 0, 100 * try_divide({gains}, {gains} + {losses}), 50)"
    }


def macd(
    terms: WindowTerms, fast: int = 12, slow: int = 26, signal: int = 9
) -> dict[str, str]:
    """Compute the MACD line (fast minus slow EMA of the close), signal line and histogram.

    An EMA of an EMA is a fixed linear combination of the two individual EMAs. Unless the signal span equals
    the fast or slow span, the signal line therefore needs only one more EMA of the close, in the same pass.
    """

    def smoothed_gap_sql(span: int) -> str:
        decay = ema_decay(span)
        signal_decay = ema_decay(signal)
        weight = decay * (1 - signal_decay) / (decay - signal_decay)
        return f"({weight!r}D * {terms.ema_gap(span)} + {1 - weight!r}D * {terms.ema_gap(signal)})"

    macd_line = f"({terms.ema_gap(slow)} - {terms.ema_gap(fast)})"
    if signal in (fast, slow):
        signal_line = terms.ema_of_gaps(macd_line, signal)
    else:
        signal_line = f"({smoothed_gap_sql(slow)} - {smoothed_gap_sql(fast)})"
    return {
        "macd_line": macd_line,
        "macd_signal": signal_line,
        "macd_hist": f"{macd_line} - {signal_line}",
        "macd_norm": f"try_divide({macd_line}, close)",
    }


def bollinger(
    terms: WindowTerms, period: int = 20, deviations: float = 2
) -> dict[str, str]:
    """Compute Bollinger Bands, %B (default 0.5) and bandwidth (default 0)."""
    mean = terms.mean("close", period)
    half_width = f"({deviations}D * {terms.deviation('close', period)})"
    return {
        "bb_upper": f"{mean} + {half_width}",
        "bb_lower": f"{mean} - {half_width}",
        "bb_pct_b": f"0.5D + coalesce(try_divide(close - {mean}, 2 * {half_width}), 0)",
        "bb_width": f"coalesce(try_divide(2 * {half_width}, {mean}), 0)",
    }


def volatility(terms: WindowTerms, periods: Sequence[int] = (10, 30)) -> dict[str, str]:
    """Compute the rolling standard deviation of one-bar returns, not annualised."""
    one_bar_return = relative_change("close", terms.lag("close"))
    return {
        f"volatility_{period}": terms.deviation(one_bar_return, period)
        for period in periods
    }


def true_range(terms: WindowTerms, period: int = 14) -> dict[str, str]:
    """Compute the true range, and its simple moving average (ATR) relative to the close."""
    prev_close = terms.lag("close")
    range_sql = (
        f"greatest(high - low, abs(high - {prev_close}), abs(low - {prev_close}))"
    )
    return {
        "true_range": range_sql,
        f"atr_{period}": f"try_divide({terms.total(range_sql, period)} / {period}, close)",
    }


def volume_activity(terms: WindowTerms, period: int = 20) -> dict[str, str]:
    """Compute the one-bar volume change, rolling volume z-score and taker buy ratio."""
    mean = terms.mean("volume", period)
    stddev = terms.deviation("volume", period)
    return {
        "volume_chg": relative_change("volume", terms.lag("volume")),
        f"volume_z_{period}": f"try_divide(volume - {mean}, {stddev})",
        "taker_buy_ratio": "try_divide(taker_buy_base, volume)",
    }


def next_bar(terms: WindowTerms) -> dict[str, str]:
    """Compute the label: 1 if the next bar closes strictly higher. The last bar gets 0 and `label_known` false."""
    next_close = terms.lead("close")
    return {
        "next_open_time": terms.lead("open_time"),
        "next_close": next_close,
        "target_up": f"IF({next_close} > close, 1, 0)",
        "label_known": f"{next_close} IS NOT NULL",
    }


CONFIGURABLE_INDICATORS = ("rsi_n", "atr_n", "bb_pct_b", "bb_width", "dist_ema_n")


def adjustable(terms: WindowTerms, period: int) -> dict[str, str]:
    """Compute the single-period indicators in `CONFIGURABLE_INDICATORS`, suffixing each name with the period."""
    bands = bollinger(terms, period)
    formulas = (
        rsi(terms, period)[f"rsi_{period}"],
        true_range(terms, period)[f"atr_{period}"],
        bands["bb_pct_b"],
        bands["bb_width"],
        ema_distance(terms, [period])[f"dist_ema_{period}"],
    )
    return {
        f"{name}_{period}": sql for name, sql in zip(CONFIGURABLE_INDICATORS, formulas)
    }


# Body, wicks and range of a bar relative to its price.
CANDLE_SHAPE_FORMULAS = {
    "body_pct": "try_divide(close - open, open)",
    "upper_wick": "try_divide(high - greatest(open, close), close)",
    "lower_wick": "try_divide(least(open, close) - low, close)",
    "high_low_range": "try_divide(high - low, close)",
}

# Cyclical encoding of the UTC time of day, so that 23:59 is adjacent to 00:00, plus the weekday.
_DAY_ANGLE = f"2 * pi() * {clock.minute_of_day('open_time')} / 1440"
CALENDAR_FORMULAS = {
    "hour_sin": f"sin({_DAY_ANGLE})",
    "hour_cos": f"cos({_DAY_ANGLE})",
    "day_of_week": clock.weekday("open_time"),
}
