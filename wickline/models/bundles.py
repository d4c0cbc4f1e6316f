"""Handing the rows of many small models to NumPy inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wickline.operators.features import FEATURE_VECTOR
from wickline.operators.series import over
from wickline.sources.tables import Schema, arrow_schema, to_ddl


class ModelBatch(NamedTuple):
    """The complete rows of a few models, each in time order. Model `i` has rows `bounds[i]:bounds[i + 1]`."""

    table: pa.Table
    x: np.ndarray
    y: np.ndarray
    bounds: np.ndarray

    def column(self, name: str) -> np.ndarray:
        return self.table[name].to_numpy()

    def models(self) -> Iterator[np.ndarray]:
        """The row numbers of each model."""
        return (np.arange(start, end) for start, end in pairwise(self.bounds))

    def has_both_labels(self, rows: np.ndarray) -> bool:
        return bool(0 < self.y[rows].sum() < len(rows))


# Row numbers within a bundle, and columns of values that belong to those rows.
FitResult = tuple[Sequence[int], Sequence[Sequence]]
FitFunction = Callable[[ModelBatch], FitResult]


def map_bundles(
    rows: DataFrame,
    group: Sequence[str],
    carry: Sequence[str],
    fit: FitFunction,
    results: Schema,
    least_rows: int = 0,
) -> DataFrame:
    """Run `fit` on groups of bounded size, about one Arrow batch of them at a time, or `least_rows` if that is more.

    `fit` picks rows and returns one column of values per entry of `results`; the output holds these
    beside the `carry` columns of the picked rows. A task holds at most `least_rows`, a batch and one group.
    """
    carry = list(dict.fromkeys(carry))
    result_types = dict(zip(results, arrow_schema(results).types))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_group(batches, least_rows):
            x = (
                table["_x"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(len(table), -1)
            )
            bounds = np.append(np.flatnonzero(table["_first"].to_numpy()), len(table))
            picked, columns = fit(ModelBatch(table, x, table["_y"].to_numpy(), bounds))
            if len(picked):
                output = table.select(carry).take(np.asarray(picked))
                for (name, kind), values in zip(
                    result_types.items(), columns, strict=True
                ):
                    output = output.append_column(
                        name, pa.array(values, kind, from_pandas=True)
                    )
                yield from output.to_batches()

    marked = rows.selectExpr(
        "*", f"row_number() {over(group, ['open_time'])} = 1 AS _first"
    )
    ordered = marked.sortWithinPartitions(*group, "open_time")
    packed = ordered.selectExpr(
        *carry, f"{FEATURE_VECTOR} AS _x", "double(target_up) AS _y", "_first"
    )
    return packed.mapInArrow(
        run, to_ddl({**dict(packed.dtypes[: len(carry)]), **results})
    )


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], least_rows: int = 0
) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no group is cut in two, and all tables but the last have `least_rows`."""
    pending = []
    for batch in batches:
        starts = np.flatnonzero(batch["_first"].to_numpy(zero_copy_only=False))
        if pending and len(starts) and sum(map(len, pending)) + starts[0] >= least_rows:
            yield pa.Table.from_batches([*pending, batch.slice(0, starts[0])])
            pending, batch = [], batch.slice(starts[0])
        pending.append(batch)
    if pending:
        yield pa.Table.from_batches(pending)


def records_to_columns(records: list[tuple]) -> FitResult:
    """Turn `(row, value, ...)` records into what a fit returns."""
    picked, *columns = zip(*records) if records else [()]
    return picked, columns
