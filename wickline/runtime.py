"""Cluster runtime utilities: size limits, shared storage, checkpointing and size-aware joins."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit, pmod
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)


class Limit(NamedTuple):
    """A size limit that can be overridden in the session config."""

    setting: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


SERIES_ROWS = Limit("spark.wickline.seriesRows", 262_144)
LOGISTIC_ROWS = Limit("spark.wickline.logisticRows", 262_144)
TREE_ROWS = Limit("spark.wickline.treeRows", 1_048_576)
TASK_ROWS = Limit("spark.wickline.taskRows", 500_000)
BROADCAST_BYTES = Limit("spark.wickline.broadcastBytes", 32 * 1024 * 1024)

_MAX_TASKS = 200_000
_SALT_BUCKETS = 16


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override configs that Spark only exposes at session level, restoring them on exit."""
    previous = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)


def get_task_count(spark: SparkSession, rows: int) -> int:
    """Return the task count for `rows` rows: at least one per core, scaling with the data up to `_MAX_TASKS`."""
    required_tasks = -(-rows // TASK_ROWS.get(spark))
    return min(max(required_tasks, spark.sparkContext.defaultParallelism), _MAX_TASKS)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, from `spark.checkpoint.dir`.

    Only a local session may go without one; it gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="wickline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, chosen: str | None) -> str:
    """Return the given output directory, defaulting to a unique path under the shared directory."""
    return (
        chosen.rstrip("/")
        if chosen
        else f"{get_shared_dir(spark)}/wickline-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_table(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet in the shared directory and read them back, for use in iterative self-joins.

    A checkpoint retains the optimiser's size estimate, which every join multiplies. Its digit count grows exponentially
    across iterations until planning takes longer than execution. Reading from Parquet resets it to the actual size.
    """
    path = resolve_output_dir(rows.sparkSession, None)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class MeasuredCheckpoint(NamedTuple):
    """A checkpointed DataFrame with its size and any other metrics observed during the write."""

    rows: DataFrame
    size_bytes: int
    figures: dict[str, Any]


def checkpoint_with_metrics(rows: DataFrame, **metric_exprs: str) -> MeasuredCheckpoint:
    """Checkpoint `rows`, computing their size and the given SQL aggregates in the same pass."""
    row_size_expr = " + ".join(
        _byte_size_sql(f"`{field.name}`", field.dataType) for field in rows.schema
    )
    aggregates = [
        expr(f"{sql} AS {name}")
        for name, sql in {**metric_exprs, "_size": f"sum({row_size_expr})"}.items()
    ]
    observation = Observation()
    checkpointed_df = checkpoint(rows.observe(observation, *aggregates))
    metrics = dict(observation.get)
    return MeasuredCheckpoint(checkpointed_df, metrics.pop("_size") or 0, metrics)


def _byte_size_sql(value: str, kind: DataType) -> str:
    if isinstance(kind, StringType | BinaryType):
        return f"16 + coalesce(octet_length({value}), 0)"
    if isinstance(kind, MapType):
        accessor_types = {"map_keys": kind.keyType, "map_values": kind.valueType}
        return " + ".join(
            _byte_size_sql(f"{accessor}({value})", ArrayType(dtype))
            for accessor, dtype in accessor_types.items()
        )
    if isinstance(kind, ArrayType):
        return f"coalesce(aggregate({value}, 16L, (n, item) -> n + {_byte_size_sql('item', kind.elementType)}), 8)"
    if isinstance(kind, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _byte_size_sql(f"{value}.`{field.name}`", field.dataType)
                    for field in kind
                ),
            ]
        )
    return "8"


def size_aware_join(
    rows: DataFrame,
    right: MeasuredCheckpoint,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Run an inner, left or semi join, broadcasting `right` only if its measured size is within the threshold.

    If `rows` may be skewed on the join key, pass columns that vary within a hot key as `spread_by`. When `right`
    is too large to broadcast, it is then replicated across salt buckets and `rows` are salted to match. No downstream
    step can rely on that partitioning, so adaptive query execution is free to split any remaining skewed partitions.
    """
    if right.size_bytes <= BROADCAST_BYTES.get(rows.sparkSession):
        return rows.join(broadcast(right.rows), list(keys), how)
    if not spread_by:
        return rows.join(right.rows.hint("merge"), list(keys), how)
    salted_df = rows.withColumn("_salt", pmod(F.hash(*spread_by), lit(_SALT_BUCKETS)))
    replicated_df = right.rows.selectExpr(
        "*", f"explode(sequence(0, {_SALT_BUCKETS - 1})) AS _salt"
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )
