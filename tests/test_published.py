"""Tests for displaying and validating published predictions, using synthetic records and quotes."""

import json

import numpy as np
import pytest

from tests import made_up
from tests.made_up import at
from tests.support import assert_same_rows, records, run_sql
from wickline import archive, plans
from wickline.plain_sql import load_statement
from wickline.sources.tables import (
    CANDLE_FEED,
    PREDICTION_RECORDS,
    SPOT_QUOTES,
    WATCHLIST,
)


def test_dashboard_formatting_rounds_half_away_from_zero(spark, tmp_path):
    cases = {
        "A": ((3249.6, 1.005, 0.5205), ("$3,249.6", "+1.01% (24h)", "52.1%")),
        "B": ((1_000_000, -0.001, 0.0145), ("$1,000,000", "-0.00% (24h)", "1.5%")),
        "C": ((0.0004, 0, 1), ("$0", "+0.00% (24h)", "100.0%")),
        "D": ((999.9995, -2.675, None), ("$1,000", "-2.68% (24h)", None)),
        "E": ((0, None, 0), ("loading...", None, "0.0%")),
        "F": ((None, 1, 0.5), ("loading...", None, "50.0%")),
    }
    body = {
        symbol: {"usd": usd, "usd_24h_change": change}
        for symbol, ((usd, change, _), _) in cases.items()
    }
    made_up.write_source_rows(tmp_path, SPOT_QUOTES, [(1, at(0), json.dumps(body))])
    made_up.write_source_rows(
        tmp_path, WATCHLIST, [(symbol, symbol) for symbol in cases]
    )
    prediction_records = [
        made_up.make_record(n, symbol, 1.999, probability_up=cases[symbol][0][2])
        for n, symbol in enumerate(cases)
    ]
    dashboard_df = plans.dashboard_view(
        spark,
        made_up.write_source_rows(tmp_path, PREDICTION_RECORDS, prediction_records),
    )
    formatted_df = dashboard_df.select(
        "symbol",
        "price_text",
        "change_text",
        "probability_text",
        "is_up",
        "updated_text",
    )
    assert records(formatted_df, "symbol") == [
        (s, *expected, False, "2024-01-01 00:01:59")
        for s, (_, expected) in cases.items()
    ]


def test_consistency_flags_are_null_when_inputs_are_missing(spark, tmp_path):
    valid_fields = {
        "probability_up": 0.5,
        "prediction": "down",
        "confidence_pct": 0.01,
        "walk_forward_accuracy": 0.5,
    }
    variants = [
        {"walk_forward_folds": []},
        {"walk_forward_folds": [0.5, None]},
        {"walk_forward_folds": [0.4, 0.7], "probability_up": 1.2},
        {"walk_forward_folds": [0.4, 0.6], "prediction": "UP"},
        {"probability_up": None},
    ]
    rows = [
        made_up.make_record(n, "A", n, **(valid_fields | variant))
        for n, variant in enumerate(variants)
    ]
    flags_df = plans.record_consistency(
        spark, made_up.write_source_rows(tmp_path, PREDICTION_RECORDS, rows)
    )
    assert [row[2:] for row in records(flags_df, "record_id")] == [
        (False, False, False, False, True),
        (False, False, False, None, False),
        (True, True, True, True, False),
        (False, True, False, False, False),
        (None, None, None, None, False),
    ]


@pytest.fixture(scope="module")
def tangle(tmp_path_factory):
    """Write records and quotes with coarse timestamps to produce many ties, corrections and out-of-order arrivals."""
    data_dir = tmp_path_factory.mktemp("tangle")
    rng = np.random.default_rng(7)
    prediction_records = [
        made_up.make_record(
            n,
            str(rng.choice(["A", "A", "A", "B", "C"])),
            generated=360 * int(rng.integers(60)),
            published=360 * int(rng.integers(60)),
            latest_candle_time=at(60 * int(rng.integers(45))).isoformat(),
            prediction=str(rng.choice(["up", "down", "UP"])),
            probability_up=int(rng.integers(-1, 12)) / 10,
            latest_close_price=int(rng.integers(3)),
        )
        for n in range(300)
    ]
    made_up.write_source_rows(data_dir, PREDICTION_RECORDS, prediction_records)
    made_up.write_source_rows(
        data_dir,
        CANDLE_FEED,
        made_up.bars("A", made_up.random_walk(40, 1).round())
        + made_up.bars("B", [1, 2], 100),
    )
    made_up.write_source_rows(
        data_dir, WATCHLIST, [("A", "a"), ("B", "a"), ("unpublished", "a"), ("C", None)]
    )
    return made_up.write_source_rows(
        data_dir,
        SPOT_QUOTES,
        [(n, at(360 * (n % 20 - 1)), '{"a": {"usd": 2}}') for n in range(100)],
    )


@pytest.mark.parametrize(
    "name", ["accuracy_over_time", "probability_calibration", "coin_flip_test"]
)
def test_scores_match_sql_for_out_of_order_records(spark, tangle, name):
    assert_same_rows(
        getattr(plans, name)(spark, tangle), run_sql(load_statement(name), tangle)
    )


@pytest.mark.parametrize(
    "query",
    [plans.quotes_with_prediction, archive.refresh_gaps, plans.prediction_outcomes],
)
def test_timelines_match_sql_for_out_of_order_records(spark, tangle, layout, query):
    assert_same_rows(
        query(spark, tangle), run_sql(load_statement(query.__name__), tangle)
    )
