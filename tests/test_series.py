"""Tests that ordered operations return the same rows whether or not a series is split into chunks."""

import numpy as np
import pandas as pd
import pytest

from tests.support import to_sorted_pandas
from wickline.functions.columns import summarise
from wickline.operators import series as series_module
from wickline.operators.rolling import with_formulas
from wickline.operators.series import OWNED_COL, Series
from wickline.runtime import SERIES_ROWS, TASK_ROWS


@pytest.fixture(scope="module")
def points():
    """Return skewed data: a hot symbol with tightly clustered timestamps, one medium series and two tiny ones."""
    rng = np.random.default_rng(1)
    times = {
        "HOT": [-(10**15), *range(400), 10**15],
        "mid ": range(0, 700, 7),
        "one": [5],
        "two": [1, 2],
    }
    table = pd.DataFrame(
        [(symbol, t) for symbol, ts in times.items() for t in ts],
        columns=["symbol", "t"],
    )
    return table.assign(value=rng.permutation(len(table)).astype(float))


@pytest.fixture
def series(spark, points, layout):
    return Series.of(
        spark.createDataFrame(points.sample(frac=1, random_state=2)), order=["t"]
    )


def test_only_long_series_are_split(series, layout):
    assert series.split_names == (None if layout == "whole" else {"HOT", "mid "})


@pytest.mark.parametrize(("hot_rows", "split"), [(40_000, None), (200_000, {"HOT"})])
def test_series_is_split_only_if_it_would_cause_a_straggler_task(
    spark, limit, hot_rows, split
):
    limit(TASK_ROWS, 50_000)
    df = spark.range(600_000).selectExpr(
        f"IF(id < {hot_rows}, 'HOT', string(id % 11)) AS symbol", "id AS t"
    )
    assert Series.of(df, order=["t"]).split_names == split


@pytest.mark.parametrize("count", [0, 3])
def test_series_handles_small_and_empty_input(spark, count):
    series = Series.of(
        spark.range(count).selectExpr("'A' AS symbol", "id AS t"), order=["t"]
    )
    assert series.numbered("place", "size").rows().count() == count


def test_row_numbers_and_per_symbol_aggregates(series, points):
    result = to_sorted_pandas(
        series.with_totals(top="max(value)").numbered("place", "size").rows(),
        "symbol",
        "t",
    )
    groups = points.groupby("symbol").value
    assert list(result.columns) == ["symbol", "t", "value", "top", "place", "size"]
    assert result.place.tolist() == groups.cumcount().tolist()
    assert result["size"].tolist() == groups.transform("size").tolist()
    assert result.top.tolist() == groups.transform("max").tolist()


def test_windows_span_chunks_and_rows_are_renumbered_after_filter(series, points):
    shifted = with_formulas(
        series,
        lambda terms: {
            "back": terms.lag("value", 95),
            "ahead": terms.lead("value", 45),
        },
    )
    result = to_sorted_pandas(
        shifted.where("value % 3 != 0").numbered("place", "size").rows(), "symbol", "t"
    )
    groups = points.groupby("symbol").value
    expected = points.assign(back=groups.shift(95), ahead=groups.shift(-45)).query(
        "value % 3 != 0"
    )
    np.testing.assert_array_equal(
        result[["back", "ahead"]], expected[["back", "ahead"]]
    )
    assert result.place.tolist() == expected.groupby("symbol").cumcount().tolist()


def test_running_max_propagates_across_all_null_chunks(series, points):
    result = to_sorted_pandas(
        series.with_earlier_max(best="IF(t < 3 OR t > 350, value, NULL)").rows(),
        "symbol",
        "t",
    )
    sparse = points.value.where((points.t < 3) | (points.t > 350))
    expected = sparse.groupby(points.symbol).transform(
        lambda values: values.cummax().ffill().shift()
    )
    np.testing.assert_array_equal(result.best, expected)


def test_latest_rows_respect_joined_per_symbol_limit(spark, series, points):
    limits_df = spark.sql(
        "VALUES ('HOT', 60), ('mid ', 3), ('two', 9) AS wanted(symbol, keep)"
    )
    result = to_sorted_pandas(
        series.join(limits_df).newest("coalesce(keep, 1)", "place", "size").rows(),
        "symbol",
        "t",
    )
    row_limits = points.symbol.map({"HOT": 60, "mid ": 3, "two": 9, "one": 1})
    expected = points[points.groupby("symbol").cumcount(ascending=False) < row_limits]
    assert result.t.tolist() == expected.t.tolist()
    assert result.place.tolist() == expected.groupby("symbol").cumcount().tolist()


def test_chunks_respect_row_limit_and_are_balanced_across_partitions(
    spark, points, limit
):
    limit(SERIES_ROWS, 40)
    hot_series = Series.of(
        spark.createDataFrame(points).where("symbol = 'HOT'"), order=["t"]
    )
    sizes = hot_series.map_pieces(
        lambda df, group_cols: summarise(
            df, group_cols, held="count(*)", own=f"count_if({OWNED_COL})"
        ),
        5,
        1,
    )
    chunks = to_sorted_pandas(sizes.rows("held", "own", "spark_partition_id() AS task"))
    assert chunks.held.max() == 40 + 5 + 1
    assert chunks.own.sum() == 402
    assert sorted(chunks.task.value_counts()) == [3, 4, 4]


def test_all_series_are_split_when_long_series_count_exceeds_limit(
    spark, points, limit, monkeypatch
):
    limit(SERIES_ROWS, 40)
    monkeypatch.setattr(series_module, "_MAX_LISTED", 1)
    series = Series.of(spark.createDataFrame(points), order=["t"])
    assert not series.whole
    result = to_sorted_pandas(series.numbered("place", "size").rows(), "symbol", "t")
    assert result.place.tolist() == points.groupby("symbol").cumcount().tolist()
