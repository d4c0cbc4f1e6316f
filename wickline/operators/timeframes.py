"""Multi-timeframe momentum indicators."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from wickline.operators import indicators
from wickline.operators.candles import resample_to_timeframes
from wickline.operators.rolling import with_formulas
from wickline.operators.series import Series

_MOMENTUM_COLUMNS = ("open_time", "ret_1", "rsi_14")


def compute_multi_timeframe_momentum(
    ticks: Series, base_minutes: int, higher_timeframes: Sequence[int]
) -> DataFrame:
    """Return each base candle's momentum along with that of the latest closed candle in each higher timeframe.

    Candles from all timeframes form one series ordered by close time, with higher timeframes first on ties.
    The candles closed as of any row are then simply the preceding rows, so no as-of join is needed.
    """
    candles = resample_to_timeframes(ticks, [base_minutes, *higher_timeframes]).select(
        "close", "close_time"
    )
    momentum = with_formulas(
        candles, partial(indicators.returns, periods=[1]), indicators.rsi
    )
    interleaved = momentum.extend(turn="-candle_minutes").arranged(
        ticks.keys, ["close_time", "turn"]
    )
    with_latest_closed = interleaved.with_earlier_max(
        **{
            f"_{width}": f"IF(candle_minutes = {width}, struct({', '.join(_MOMENTUM_COLUMNS)}), NULL)"
            for width in higher_timeframes
        }
    )
    return with_latest_closed.where(f"candle_minutes = {base_minutes}").rows(
        *ticks.keys,
        "open_time",
        "close",
        "ret_1",
        "rsi_14",
        *(
            f"_{width}.{name} AS {name}_{width}"
            for width in higher_timeframes
            for name in _MOMENTUM_COLUMNS
        ),
    )
