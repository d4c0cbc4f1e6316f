"""The logistic queries against brute-force fits, inside tasks and across the cluster."""

import numpy as np
import pandas as pd
import pytest

from tests import brute_force, made_up
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    to_sorted_pandas,
    sample,
    stop_before_writing,
)
from wickline import jobs
from wickline.models.backfill import compute_daily_predictions
from wickline.operators.features import read_features
from wickline.runtime import LOGISTIC_ROWS, SERIES_ROWS
from wickline.sources.tables import CANDLE_FEED
from wickline.stores.backfill import BackfillStore


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    """Write series with edge-case lengths, a flat series, and one that only rises during its first folds."""
    closes = {
        f"{num_rows} rows": made_up.random_walk(49 + num_rows, num_rows, 0.4)
        for num_rows in (5, 49, 50, 72, 75, 671)
    }
    closes |= {
        "flat": [1.0] * 400,
        "late turn": [*range(2, 290), *(190 + made_up.random_walk(100, 1))],
    }
    feed = [
        bar
        for n, symbol in enumerate(closes)
        for bar in made_up.bars(symbol, closes[symbol], 1000 * n)
    ]
    return made_up.write_source_rows(
        tmp_path_factory.mktemp("market"), CANDLE_FEED, feed
    )


@pytest.fixture(params=["in tasks", "across the cluster"])
def solver(request, limit):
    if request.param == "across the cluster":
        limit(SERIES_ROWS, 200)
        limit(LOGISTIC_ROWS, 200)


def test_daily_models_train_only_on_prior_days(spark, market, layout):
    expected = []
    for _, rows in brute_force.feature_rows(market).groupby("symbol"):
        for date, day_rows in rows.groupby(rows.open_time.dt.date):
            train = rows[rows.open_time.dt.date < date].tail(100)
            if len(train) >= 30 and train.target_up.nunique() == 2:
                expected.append(
                    brute_force.score(train, day_rows).assign(model_date=date)
                )
    expected = pd.concat(expected)
    result = to_sorted_pandas(
        compute_daily_predictions(read_features(spark, market), history_rows=100),
        "symbol",
        "open_time",
    )
    exact_cols = [
        "symbol",
        "open_time",
        "model_date",
        "n_train",
        "target_up",
        "label_known",
    ]
    assert (
        result[exact_cols].to_numpy().tolist()
        == expected[exact_cols].to_numpy().tolist()
    )
    np.testing.assert_allclose(
        result.probability_up, expected.probability_up, atol=1e-6
    )


def test_backfill_resumes_after_crash_and_processes_new_bars(spark, tmp_path):
    bars = made_up.bars("A", made_up.random_walk(300, seed=1))
    data_dir = made_up.write_source_rows(tmp_path, CANDLE_FEED, bars[:250])
    output_dir = str(tmp_path / "out")
    with stop_before_writing("history", after=1), pytest.raises(SimulatedCrash):
        jobs.prediction_backfill(spark, data_dir, output_dir)
    assert jobs.prediction_backfill(spark, data_dir, output_dir).count() == 250 - 96
    made_up.write_source_rows(tmp_path, CANDLE_FEED, bars[250:])
    resumed_df = jobs.prediction_backfill(spark, data_dir, output_dir)
    assert_same_rows(
        resumed_df, jobs.prediction_backfill(spark, data_dir, stages=1), tolerance=1e-7
    )


def test_backfill_updates_only_symbols_with_late_revised_or_withdrawn_bars(
    spark, tmp_path
):
    symbols = ("late", "revised", "withdrawn", "quiet")
    late, revised, withdrawn, unchanged = (
        made_up.bars(s, made_up.random_walk(300, n), 1000 * n)
        for n, s in enumerate(symbols)
    )
    data_dir = made_up.write_source_rows(
        tmp_path, CANDLE_FEED, late[:168] + late[192:] + revised + withdrawn + unchanged
    )
    history = BackfillStore(spark, str(tmp_path / "out")).history
    jobs.prediction_backfill(spark, data_dir, str(tmp_path / "out"), stages=1)

    tombstones = [
        bar | {"candle_id": bar["candle_id"] + 9000, "close": None}
        for bar in [withdrawn[200], *withdrawn[288:]]
    ]
    made_up.write_source_rows(
        tmp_path,
        CANDLE_FEED,
        [*late[168:192], revised[216] | {"candle_id": 9000, "close": 500}, *tombstones],
    )
    with stop_before_writing("history", after=1), pytest.raises(SimulatedCrash):
        jobs.prediction_backfill(spark, data_dir, str(tmp_path / "out"))
    resumed_df = jobs.prediction_backfill(
        spark, data_dir, str(tmp_path / "out"), stages=1
    )
    assert_same_rows(
        resumed_df,
        compute_daily_predictions(read_features(spark, data_dir)).select(
            *resumed_df.columns
        ),
        1e-7,
    )
    changed_rows = pd.concat(
        to_sorted_pandas(history.changes(commit)) for commit in history.commits()[1:]
    )
    assert set(changed_rows.symbol) == set(
        symbols[:3]
    ) and changed_rows.open_time.min() >= made_up.at(144 * 60)
