"""Tests comparing indicators with closed-form results and iterative reference calculations."""

import math
from functools import partial

import numpy as np
import pandas as pd
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from tests import made_up
from tests.support import assert_same_rows, to_sorted_pandas
from wickline import plans
from wickline.operators import indicators
from wickline.operators.bars import build_bar_series
from wickline.operators.features import FEATURES
from wickline.operators.rolling import WindowTerms, with_formulas
from wickline.runtime import SERIES_ROWS
from wickline.sources.tables import CANDLE_FEED

RAMP = np.arange(100.0, 160.0)


@pytest.fixture(scope="module")
def shapes(spark, tmp_path_factory):
    """Return the features of several simple synthetic series, keyed by symbol."""
    bars_with_zero_volume = made_up.bars("dry", RAMP, 300)
    bars_with_zero_volume[55]["volume"] = 0
    feed = [
        *made_up.bars("ramp", RAMP),
        *made_up.bars("falling", RAMP[::-1], 100),
        *made_up.bars("flat", [50_000.1] * 60, 200),
        *bars_with_zero_volume,
        *(bar | {"volume": 0.1} for bar in made_up.bars("steady volume", RAMP, 400)),
        *made_up.bars("49 bars", RAMP[:49], 500),
        *made_up.bars("50 bars", RAMP[:50], 600),
    ]
    data_dir = made_up.write_source_rows(
        tmp_path_factory.mktemp("shapes"), CANDLE_FEED, feed
    )
    return dict(
        list(
            to_sorted_pandas(plans.feature_table(spark, data_dir), "open_time").groupby(
                "symbol"
            )
        )
    )


def test_linear_ramp_matches_closed_form_values(shapes):
    ema_12 = 159 - 5.5 * (1 - (11 / 13) ** 59)
    ema_26 = 159 - 12.5 * (1 - (25 / 27) ** 59)
    macd_line = pd.Series(
        [12.5 * (1 - (25 / 27) ** i) - 5.5 * (1 - (11 / 13) ** i) for i in range(60)]
    )
    expected = {
        **{f"ret_{period}": period / (159 - period) for period in (1, 3, 6, 12)},
        **{
            f"dist_sma_{period}": (period - 1) / (319 - period)
            for period in (5, 10, 20, 50)
        },
        "dist_ema_12": 159 / ema_12 - 1,
        "dist_ema_26": 159 / ema_26 - 1,
        "rsi_14": 50,
        "macd_hist": macd_line.iloc[-1]
        - macd_line.ewm(span=9, adjust=False).mean().iloc[-1],
        "macd_norm": (ema_12 - ema_26) / 159,
        "bb_pct_b": 0.5 + 9.5 / (4 * math.sqrt(35)),
        "bb_width": 4 * math.sqrt(35) / 149.5,
        **{
            f"volatility_{period}": np.std(1 / np.arange(159 - period, 159), ddof=1)
            for period in (10, 30)
        },
        "atr_14": 2 / 159,
        "volume_chg": 1 / 68,
        "volume_z_20": 9.5 / math.sqrt(35),
        "taker_buy_ratio": 0.5,
        "body_pct": 0.5 / 158.5,
        "upper_wick": 1 / 159,
        "lower_wick": 0.5 / 159,
        "high_low_range": 2 / 159,
        "hour_sin": math.sin(11 * math.pi / 12),
        "hour_cos": math.cos(11 * math.pi / 12),
        "day_of_week": 2,
    }
    ramp = shapes["ramp"]
    assert ramp[list(FEATURES)].iloc[-1].to_dict() == pytest.approx(expected, abs=1e-12)
    assert ramp.target_up.tolist() == [1] * 10 + [0]
    assert ramp.label_known.tolist() == [True] * 10 + [False]


def test_falling_series_has_zero_rsi_and_no_up_labels(shapes):
    assert set(shapes["falling"].rsi_14) == set(shapes["falling"].target_up) == {0}


def test_flat_series_returns_exact_defaults_regardless_of_price(shapes):
    flat = shapes["flat"]
    assert set(flat.rsi_14) == {50}
    assert set(flat.bb_pct_b) == {0.5}
    for name in (
        "bb_width",
        "macd_hist",
        "dist_sma_50",
        "dist_ema_26",
        "volatility_30",
        "target_up",
    ):
        assert set(flat[name]) == {0}


def test_rows_with_missing_features_are_dropped(shapes):
    hours = (shapes["dry"].open_time - made_up.START) // pd.Timedelta(hours=1)
    assert hours.tolist() == [49, 50, 51, 52, 53, 54, 57, 58, 59]
    assert shapes["dry"].row_index.tolist() == list(range(9))
    assert len(shapes["50 bars"]) == 1
    assert not {"49 bars", "steady volume"} & set(shapes)


def test_features_have_no_lookahead_bias(shapes):
    assert (
        shapes["50 bars"][list(FEATURES)].iloc[0].tolist()
        == shapes["ramp"][list(FEATURES)].iloc[0].tolist()
    )


@pytest.mark.parametrize("series_rows", [100_000, 3_000])
def test_ema_and_macd_match_pandas_on_long_series(spark, limit, series_rows):
    limit(SERIES_ROWS, series_rows)
    closes = pd.Series(made_up.random_walk(36_000, seed=3))
    closes[[1023, 2999, 16_384]] *= 1000
    closes[5000:5100] = 0
    spans = (1, 2, 12, 26, 200)
    bars = build_bar_series(
        spark.createDataFrame(
            made_up.make_arrow_table(CANDLE_FEED, made_up.bars("A", closes))
        ),
        ["close"],
    )
    indicator_series = with_formulas(
        bars, partial(indicators.ema_distance, spans=spans), indicators.macd
    )
    result = to_sorted_pandas(indicator_series.rows(), "open_time")
    expected = {span: closes.ewm(span=span, adjust=False).mean() for span in spans}
    for span in spans:
        np.testing.assert_allclose(
            result[f"ema_{span}"], expected[span], rtol=1e-11, atol=1e-25
        )
    signal = (expected[12] - expected[26]).ewm(span=9, adjust=False).mean()
    assert ((result.macd_signal - signal).abs() < 1e-11 * expected[26]).all()


@pytest.mark.parametrize(
    ("fast", "slow", "signal"),
    [(5, 35, 5), (3, 10, 10), (1, 4, 1), (3, 10, 1), (3, 10, 16)],
)
def test_macd_with_custom_spans(spark, limit, fast, slow, signal):
    limit(SERIES_ROWS, 1000)
    closes = pd.Series(made_up.random_walk(7000, seed=6))
    bars = build_bar_series(
        spark.createDataFrame(
            made_up.make_arrow_table(CANDLE_FEED, made_up.bars("A", closes))
        ),
        ["close"],
    )
    result_df = with_formulas(
        bars, partial(indicators.macd, fast=fast, slow=slow, signal=signal)
    ).rows()
    macd_line = (
        closes.ewm(span=fast, adjust=False).mean()
        - closes.ewm(span=slow, adjust=False).mean()
    )
    expected = macd_line.ewm(span=signal, adjust=False).mean()
    np.testing.assert_allclose(
        to_sorted_pandas(result_df, "open_time").macd_signal,
        expected,
        rtol=0,
        atol=1e-10,
    )


def test_rolling_statistics_match_direct_computation_for_any_period(spark):
    closes = 1e6 + made_up.random_walk(400, seed=4) / 1000
    feed = made_up.bars("A", closes)
    for bar in feed:
        bar["volume"] = None if bar["candle_id"] == 250 else bar["close"]
    closes[250] = np.nan
    periods = (1, 2, 4, 5, 6, 13, 101)

    def build_rolling_stats(terms):
        means = {f"mean_{period}": terms.mean("volume", period) for period in periods}
        return means | {
            f"deviation_{period}": terms.deviation("volume", period)
            for period in periods
        }

    bars = build_bar_series(
        spark.createDataFrame(made_up.make_arrow_table(CANDLE_FEED, feed)), ["volume"]
    )
    result = to_sorted_pandas(
        with_formulas(bars, build_rolling_stats).rows(), "open_time"
    )
    assert result.deviation_1.isna().all()
    for period in periods:
        windows = sliding_window_view(
            np.append([np.nan] * (period - 1), closes), period
        )
        np.testing.assert_allclose(
            result[f"mean_{period}"], windows.mean(axis=1), rtol=1e-14
        )
        if period > 1:
            np.testing.assert_allclose(
                result[f"deviation_{period}"], windows.std(axis=1, ddof=1), atol=1e-9
            )


def test_features_are_bitwise_identical_when_series_is_split(spark, limit, tmp_path):
    data_dir = made_up.write_source_rows(
        tmp_path, CANDLE_FEED, made_up.bars("A", made_up.random_walk(7000, seed=5))
    )
    unsplit_features = plans.feature_table(spark, data_dir).toArrow()
    limit(SERIES_ROWS, 2048)
    assert_same_rows(
        plans.feature_table(spark, data_dir), unsplit_features, tolerance=0
    )


@pytest.mark.parametrize(
    "definition",
    [
        partial(indicators.rsi, period=0),
        partial(indicators.ema_distance, spans=[0]),
        partial(indicators.macd, signal=0),
    ],
)
def test_invalid_periods_raise_value_error(definition):
    with pytest.raises(ValueError):
        definition(WindowTerms())
