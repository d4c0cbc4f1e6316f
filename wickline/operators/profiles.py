"""Statistics for profiling features before model training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wickline.functions import clock
from wickline.functions.columns import summarise
from wickline.functions.numeric import relative_change
from wickline.operators import indicators
from wickline.operators.bars import BAR_END
from wickline.operators.features import FEATURE_NAME, EXPLODE_FEATURES
from wickline.operators.folds import MIN_STDDEV
from wickline.operators.rolling import with_formulas
from wickline.operators.series import Series


def compute_label_correlations(features: Series) -> DataFrame:
    """Compute class means and the Pearson correlation with the label, per series and feature."""
    values = features.where("label_known").select("target_up", EXPLODE_FEATURES)
    moments = values.transform(
        summarise,
        [*features.keys, "place"],
        n_rows="count(*)",
        mean_up="avg(IF(target_up = 1, value, NULL))",
        mean_down="avg(IF(target_up = 0, value, NULL))",
        spread="stddev_pop(value)",
        up_share="avg(target_up)",
        covariance="covar_pop(value, target_up)",
    )
    is_defined = f"spread >= {MIN_STDDEV} AND up_share > 0 AND up_share < 1"
    pearson = "try_divide(covariance, spread * sqrt(up_share * (1 - up_share)))"
    correlation = (
        f"IF({is_defined}, greatest(-1, least(1, {pearson})), NULL) AS correlation"
    )
    return moments.rows(
        *features.keys,
        f"{FEATURE_NAME} AS feature",
        "n_rows",
        "mean_up",
        "mean_down",
        correlation,
    )


def compute_feature_drift(examples: Series) -> DataFrame:
    """Measure train-to-test drift per series and feature. Metrics are null if the feature is constant in training.

    `mean_shift` is the change in the mean, in training standard deviations. `spread_ratio` is the ratio of test
    to training standard deviation.
    """
    train_value = "IF(is_test, NULL, value)"
    test_value = "IF(is_test, value, NULL)"
    moments = examples.select("is_test", EXPLODE_FEATURES).transform(
        summarise,
        [*examples.keys, "place"],
        n_train=f"count({train_value})",
        n_test=f"count({test_value})",
        move=f"avg({test_value}) - avg({train_value})",
        train_spread=f"stddev_pop({train_value})",
        test_spread=f"stddev_pop({test_value})",
    )
    train_stddev = f"IF(train_spread < {MIN_STDDEV}, NULL, train_spread)"
    metrics = (
        f"move / {train_stddev} AS mean_shift",
        f"test_spread / {train_stddev} AS spread_ratio",
    )
    return moments.rows(
        *examples.keys, f"{FEATURE_NAME} AS feature", "n_train", "n_test", *metrics
    )


def compute_feature_quantiles(
    features: Series,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate feature quantiles across all series, using mergeable sketches with `1 / accuracy` rank error."""
    percentiles_sql = f"array({', '.join(map(str, percentiles))})"
    probabilities_sql = (
        f"array({', '.join(f'{percentile / 100}D' for percentile in percentiles)})"
    )
    quantiles = summarise(
        features.rows(EXPLODE_FEATURES),
        ["place"],
        n_rows="count(*)",
        estimates=f"percentile_approx(value, {probabilities_sql}, {accuracy})",
    )
    exploded = quantiles.selectExpr("*", "posexplode(estimates) AS (point, estimate)")
    return exploded.selectExpr(
        f"{FEATURE_NAME} AS feature",
        f"{percentiles_sql}[point] AS percent_point",
        "n_rows",
        "estimate",
    )


def compute_seasonality(bars: Series) -> DataFrame:
    """Aggregate next-bar direction and return by bar interval, UTC weekday and hour, across all series."""
    dimensions = {
        "candle_minutes": clock.elapsed("open_time", BAR_END, clock.MINUTE),
        "day_of_week": clock.weekday("open_time"),
        "hour_of_day": f"int({clock.minute_of_day('open_time')} div 60)",
    }
    labelled = with_formulas(bars, indicators.next_bar).where("label_known")
    per_series = labelled.extend(
        **dimensions, next_return=relative_change("next_close", "close")
    ).transform(
        summarise,
        [*bars.keys, *dimensions],
        bars="count(*)",
        ups="sum(target_up)",
        total_return="sum(next_return)",
        n_returns="count(next_return)",
    )
    return summarise(
        per_series.rows(),
        dimensions,
        n_bars="sum(bars)",
        n_symbols="count(*)",
        up_share="sum(ups) / sum(bars)",
        mean_next_return="try_divide(sum(total_return), sum(n_returns))",
    )
