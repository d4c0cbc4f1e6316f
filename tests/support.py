"""Shared test helpers for locating sample data, running reference SQL and comparing rows."""

from __future__ import annotations

import itertools
import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame, SparkSession

from wickline.stores.export import Export
from wickline.stores.table import Table


def sample(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def to_sorted_pandas(data: DataFrame | pa.Table, *sort_cols: str) -> pd.DataFrame:
    """Convert to a pandas DataFrame with UTC timestamps, sorted by `sort_cols` if given."""
    pdf = _to_arrow_table(data).to_pandas()
    return pdf.sort_values(list(sort_cols), ignore_index=True) if sort_cols else pdf


def records(df: DataFrame, *sort_cols: str) -> list[tuple]:
    """Collect the rows as tuples with UTC timestamps, sorted by `sort_cols` if given."""
    table = (
        _to_arrow_table(df).sort_by([(name, "ascending") for name in sort_cols])
        if sort_cols
        else _to_arrow_table(df)
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def roc_auc(scores: pd.DataFrame) -> float:
    """Compute the ROC AUC of `probability_up` against the `target_up` label."""
    is_up = scores.target_up == 1
    return (scores.probability_up.rank()[is_up].mean() - (is_up.sum() + 1) / 2) / (
        ~is_up
    ).sum()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that schemas and rows match, ignoring row order. Doubles use an absolute and relative `tolerance`."""
    actual, expected = _to_arrow_table(actual), _to_arrow_table(expected)
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    exact_cols = [
        field.name
        for field in actual.schema
        if field.type != pa.float64() and not pa.types.is_list(field.type)
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in exact_cols])
        for table in (actual, expected)
    )
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), f"list lengths of {name}"
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        assert (
            actual_col.type == expected_col.type
        ), f"{name} is {actual_col.type} instead of {expected_col.type}"
        assert actual_col.is_null().equals(expected_col.is_null()), f"nulls of {name}"
        if name in exact_cols:
            mismatch = pc.not_equal(actual_col, expected_col)
            assert not pc.any(
                mismatch
            ).as_py(), f"{name}: {actual_col.filter(mismatch)[:3]} != {expected_col.filter(mismatch)[:3]}"
        else:
            np.testing.assert_allclose(
                actual_col.drop_null(),
                expected_col.drop_null(),
                tolerance,
                tolerance,
                False,
                name,
            )


def _to_arrow_table(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def count_input_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the rows an action's Spark jobs read from table files. Spark does not count checkpoint reads."""
    sc = spark.sparkContext._jsc.sc()
    job_tag = uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    sc.listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stages = {
        stage
        for job in tracker.getJobIdsForTag(job_tag)
        for stage in tracker.getJobInfo(job).get().stageIds()
    }
    return sum(
        sc.statusStore().lastStageAttempt(stage).inputRecords() for stage in stages
    )


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stop_before_writing(table_name: str, after: int = 0) -> Iterator[None]:
    """Raise `SimulatedCrash` on writes to the named table or export, once `after` writes have succeeded."""
    write_counter = itertools.count()

    def inject_failure(write_fn):
        def wrapper(store: Table | Export, *args):
            if Path(store.path).name == table_name and next(write_counter) >= after:
                raise SimulatedCrash(table_name)
            return write_fn(store, *args)

        return wrapper

    with mock.patch.object(Table, "_write", inject_failure(Table._write)):
        with mock.patch.object(Export, "_write", inject_failure(Export._write)):
            yield
