"""Join published predictions to their next-bar outcomes and compute evaluation metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wickline import runtime
from wickline.functions import clock
from wickline.functions.columns import extend, deduplicate_by_rank, summarise
from wickline.functions.numeric import relative_change
from wickline.operators import indicators
from wickline.operators.rolling import WindowTerms, with_formulas
from wickline.operators.series import Series, over

_BAR_KEY = ["symbol", "latest_candle_time"]
OUTCOME_COUNT_AGGS = {
    "n_predictions": "count(*)",
    "n_settled": "count(is_hit)",
    "n_hits": "count_if(is_hit)",
}

# Two-sided critical value of the standard normal distribution at the 5% significance level.
_CRITICAL_Z = 1.96


def get_current_predictions(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the latest version of each report if it predicts up or down, including any `extra_columns`."""
    projected = records.select(
        "symbol",
        "generated_at",
        "record_id",
        "latest_candle_time",
        "prediction",
        *extra_columns,
    )
    return deduplicate_by_rank(
        projected, ["symbol", "generated_at"], "record_id"
    ).where("prediction IN ('up', 'down')")


def _compute_next_bar_moves(bars: Series) -> DataFrame:
    labelled = with_formulas(bars, indicators.next_bar).where("label_known")
    return labelled.rows(
        "symbol",
        "open_time AS latest_candle_time",
        "close AS bar_close",
        "next_open_time",
        "next_close",
        "IF(target_up = 1, 'up', 'down') AS actual",
    )


def _keep_latest_prediction_per_bar(predictions: DataFrame) -> DataFrame:
    return deduplicate_by_rank(predictions, _BAR_KEY, "generated_at")


def join_outcomes(predictions: DataFrame, bars: Series) -> DataFrame:
    """Left join each prediction to its next-bar outcome, which is null until both bars exist."""
    joined = predictions.join(_compute_next_bar_moves(bars), _BAR_KEY, "left")
    return joined.selectExpr(
        *predictions.columns,
        "bar_close",
        "next_close",
        "actual",
        "prediction = actual AS is_hit",
    )


def compute_daily_accuracy(outcomes: DataFrame) -> DataFrame:
    """Compute daily, rolling seven-day and cumulative accuracy per symbol. Windows run over daily aggregates."""
    daily_counts = summarise(
        extend(outcomes, day=clock.epoch_day("generated_at")),
        ["symbol", "day"],
        **OUTCOME_COUNT_AGGS,
    )

    def accuracy_sql(frame: str) -> str:
        window = over(["symbol"], ["day"], frame)
        return f"try_divide(sum(n_hits) {window}, sum(n_settled) {window})"

    return daily_counts.selectExpr(
        "symbol",
        "date_from_unix_date(day) AS report_date",
        *OUTCOME_COUNT_AGGS,
        "try_divide(n_hits, n_settled) AS accuracy",
        f"{accuracy_sql('RANGE 6 PRECEDING')} AS accuracy_7d",
        f"{accuracy_sql('RANGE UNBOUNDED PRECEDING')} AS accuracy_to_date",
    )


def compute_calibration(outcomes: DataFrame) -> DataFrame:
    """Compare predicted probability with the observed up rate, per model type and probability bin of width 0.1."""
    binned = extend(
        outcomes.where("is_hit IS NOT NULL AND probability_up BETWEEN 0 AND 1"),
        model_type="coalesce(model_type, 'unknown')",
        # Use decimal arithmetic so that a probability just below a bin edge is not rounded into the next bin.
        band="int(least(floor(try_cast(probability_up AS decimal(21, 20)) * 10), 9))",
        went_up="int(actual = 'up')",
    )
    return summarise(
        binned,
        ["model_type", "band"],
        n_predictions="count(*)",
        mean_probability="avg(probability_up)",
        up_share="avg(went_up)",
        accuracy="avg(int(is_hit))",
        brier_score="avg((probability_up - went_up) * (probability_up - went_up))",
    )


def run_sign_test(predictions: DataFrame, bars: Series) -> DataFrame:
    """Run a sign test per symbol. Reports on the same bar are not independent, so only the latest is evaluated."""
    stats = summarise(
        join_outcomes(_keep_latest_prediction_per_bar(predictions), bars).where(
            "is_hit IS NOT NULL"
        ),
        ["symbol"],
        n_bars="count(*)",
        n_hits="count_if(is_hit)",
        accuracy="avg(int(is_hit))",
        claimed_accuracy="avg(walk_forward_accuracy)",
        z_score="(2 * count_if(is_hit) - count(*)) / sqrt(count(*))",
    )
    return extend(
        stats,
        verdict=f"""CASE
            WHEN z_score > {_CRITICAL_Z} THEN 'better'
            WHEN z_score < -{_CRITICAL_Z} THEN 'worse'
            ELSE 'coin_flip' END""",
    )


def backtest_with_fees(predictions: DataFrame, bars: Series, fee: float) -> DataFrame:
    """Backtest a fixed-notional strategy per symbol that follows each bar's latest prediction for one bar.

    A position is held while consecutive bars have the same prediction. Entry and exit each cost `fee`, as
    a fraction of the notional; `break_even_fee` is the fee at which the net return is zero.
    """

    def flag_position_entries(terms: WindowTerms) -> dict[str, str]:
        is_same_position = f"{terms.lag('next_open_time')} = latest_candle_time AND {terms.lag('prediction')} = prediction"
        return {"opens": f"({is_same_position}) IS NOT TRUE"}

    gain = f"IF(prediction = 'up', 1, -1) * {relative_change('next_close', 'bar_close')} AS gain"
    outcomes = (
        _keep_latest_prediction_per_bar(predictions)
        .join(_compute_next_bar_moves(bars), _BAR_KEY)
        .where("bar_close > 0 AND next_close > 0")
    )
    bar_returns = runtime.checkpoint(
        outcomes.selectExpr(*_BAR_KEY, "next_open_time", "prediction", gain)
    )
    return with_formulas(
        Series.of(bar_returns, order=["latest_candle_time"]), flag_position_entries
    ).summarise(
        n_bars="count(*)",
        n_positions="count_if(opens)",
        gross_return="sum(gain)",
        net_return=f"sum(gain) - 2 * {fee!r}D * count_if(opens)",
        break_even_fee="sum(gain) / (2 * count_if(opens))",
    )
