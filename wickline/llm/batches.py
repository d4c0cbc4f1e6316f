"""Helpers for vectorised text processing on executors, in batches of a few megabytes."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, explode_outer, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wickline.sources.tables import Schema, to_ddl

SLICE_SIZE = 2 << 20


def slices_by_size(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Split a sequence into slices whose total size, excluding each slice's last item, is less than `budget`."""
    offsets = np.cumsum(sizes) - sizes
    starts = np.flatnonzero(np.diff(offsets // budget, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def batch_slices(values: pa.Array, budget: int = SLICE_SIZE) -> Iterator[slice]:
    """Return slices of about `budget` bytes (for strings) or elements (for lists). Values are never split."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    return slices_by_size(lengths.fill_null(0).to_numpy().astype(np.int64) + 1, budget)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `start, ..., start + length - 1` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def distinct_sorted(values: np.ndarray) -> np.ndarray:
    """Remove duplicates from a sorted array."""
    is_new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_new[1:])
    return values[is_new]


def arrow_schema(fields: Schema) -> pa.Schema:
    return pa.schema(to_arrow_type(StructType.fromDDL(to_ddl(fields))))


def make_batch_udf(
    compute: Callable[[pa.Array], Sequence], fields: Schema, budget: int = SLICE_SIZE
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that returns a struct of `fields`. `compute` maps a slice of values to those columns."""
    schema = arrow_schema(fields)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in batch_slices(batch, budget):
                columns = zip(compute(batch[batch_slice]), schema.types, strict=True)
                yield pa.StructArray.from_arrays(
                    [pa.array(*column) for column in columns], fields=list(schema)
                )

    return arrow_udf(process_batches, StructType.fromDDL(to_ddl(fields)))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append the fields of `struct_col` as columns, replacing any existing columns with the same names.

    Wrapping the struct in a generator ensures it is evaluated once per row, regardless of later selects or filters.
    """
    temp_col = f"result_{uuid.uuid4().hex}"
    exploded = df.select("*", explode_outer(array(struct_col)).alias(temp_col))
    fields = exploded.schema[temp_col].dataType.names
    return exploded.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def text_or_empty(name: str = "text") -> Column:
    """Cast the named column to string, replacing nulls with an empty string."""
    return coalesce(col(name).cast("string"), lit(""))
