"""Input feeds for streaming jobs: live file ingestion or replay from an archive."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wickline import folders, runtime
from wickline.functions.columns import extend
from wickline.sources.tables import SourceTable, to_ddl
from wickline.stores.export import Export

_BATCH_BYTES_PER_CORE = 16 << 20
_FEW_PARTS = 8


class Sink(NamedTuple):
    """A stream and its `merge(batch_df, batch_label)` callback. A reprocessed micro-batch keeps its original label.

    `redoes_history` marks a sink that reprocesses a symbol's stored rows in every batch containing that symbol.
    """

    name: str
    stream: DataFrame
    merge: Callable[[DataFrame, str], object]
    mode: str = "append"
    has_state: bool = False
    redoes_history: bool = False

    def start(
        self,
        output_path: str,
        trigger_interval: str | None,
        state_partitions: int | None,
    ) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint under `output_path` if one exists."""
        # Disable artifact isolation, or every query start has to warm up its own class loader and Python workers.
        spark_conf = {"spark.sql.artifact.isolation.enabled": "false"}
        if self.has_state and state_partitions:
            spark_conf["spark.sql.shuffle.partitions"] = str(state_partitions)
        with runtime.session_settings(self.stream.sparkSession, spark_conf):
            return (
                self.stream.writeStream.outputMode(self.mode)
                .trigger(
                    processingTime=trigger_interval,
                    availableNow=None if trigger_interval else True,
                )
                .foreachBatch(self._merge_batch)
                .start(checkpointLocation=f"{output_path}/checkpoints/{self.name}")
            )

    def _merge_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch. The label includes the query ID because batch IDs reset with a new checkpoint."""
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        self.merge(batch_df, f"{query_id[:8]}-batch-{batch_id}")


# Takes one stream per input table and returns the job's sinks.
Job = Callable[..., Sequence[Sink]]


@dataclass(frozen=True)
class Live:
    """Stream new files from the source directories, oldest first, in micro-batches of about `batch_bytes`.

    If `every` is a trigger interval such as `1 hour`, the job keeps running; otherwise it processes the available
    data and stops. Spark fixes `state_partitions` when a query first starts, so it cannot be changed later.
    """

    every: str | None = None
    batch_bytes: int | None = None
    state_partitions: int | None = None

    def run(
        self,
        spark: SparkSession,
        data_dir: str,
        output_path: str,
        tables: Sequence[SourceTable],
        job: Job,
    ) -> None:
        max_bytes = self.batch_bytes or _get_default_batch_bytes(spark)
        streams = (
            _read_stream(
                spark, table, table.path(data_dir), maxBytesPerTrigger=max_bytes
            )
            for table in tables
        )
        self.follow(job(*streams), output_path)

    def follow(self, sinks: Sequence[Sink], output_path: str) -> None:
        """Start one query per sink and block until they all terminate."""
        active_queries = []
        try:
            for sink in sinks:
                active_queries.append(
                    sink.start(output_path, self.every, self.state_partitions)
                )
            # Poll the queries in turn so a failure in one is raised while the others are still running.
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(5)
                ]
        finally:
            for query in active_queries:
                query.stop()


@dataclass(frozen=True)
class Replay:
    """Backfill from archived tables whose files are unordered.

    A single pass partitions the rows by arrival hour into at least `batches` parts of about `batch_bytes` each.
    The parts are then moved to an inbox directory, one per micro-batch. The watermark only advances between
    batches, so a job's state is bounded by the batch size rather than the archive size.

    A job that reprocesses history has no such state, and each extra part can cost as much as the whole archive.
    Unless `batch_bytes` is set, it uses only `batches` parts, which keeps its cost linear in the archive size.
    """

    batches: int = 3
    batch_bytes: int | None = None

    def run(
        self,
        spark: SparkSession,
        data_dir: str,
        output_path: str,
        tables: Sequence[SourceTable],
        job: Job,
    ) -> None:
        sinks = job(
            *(
                _read_stream(spark, table, f"{output_path}/inbox/{table.name}/*")
                for table in tables
            )
        )
        n_parts = self.batches
        if self.batch_bytes or not all(sink.redoes_history for sink in sinks):
            archive_bytes = sum(
                folders.size(spark, table.path(data_dir)).bytes for table in tables
            )
            n_parts = max(
                n_parts,
                -(
                    -archive_bytes
                    // (self.batch_bytes or _get_default_batch_bytes(spark))
                ),
            )
        n_rows = sum(
            _write_replay_parts(
                spark, table, data_dir, f"{output_path}/waiting/{table.name}", n_parts
            )
            for table in tables
        )
        live_feed = Live(
            state_partitions=runtime.get_task_count(spark, n_rows // n_parts)
        )
        for part_number in range(n_parts):
            pending_tables = [
                table.name
                for table in tables
                if folders.exists(
                    spark, f"{output_path}/waiting/{table.name}/part={part_number}"
                )
            ]
            for name in pending_tables:
                folders.move(
                    spark,
                    f"{output_path}/waiting/{name}/part={part_number}",
                    f"{output_path}/inbox/{name}/{part_number:08d}",
                )
            # The first iteration also processes any files an interrupted replay left in the inbox.
            if pending_tables or part_number == 0:
                live_feed.follow(sinks, output_path)


def _get_default_batch_bytes(spark: SparkSession) -> int:
    return _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def _read_stream(
    spark: SparkSession, table: SourceTable, path: str, **options: int
) -> DataFrame:
    return table.arrived(
        spark.readStream.schema(to_ddl(table.schema)).options(**options).parquet(path),
        table.since,
    )


def _write_replay_parts(
    spark: SparkSession, table: SourceTable, data_dir: str, path: str, n_parts: int
) -> int:
    """Stage a table's rows at `path` in up to `n_parts` parts, unless already staged. Return the row count."""
    hour_expr = f"unix_seconds({table.arrival}) div 3600"
    hourly_stats = table.tally(table.read(spark, data_dir), hour_expr)
    *row_offsets, total_rows = accumulate(
        (stats.n_rows for stats in hourly_stats), initial=0
    )
    staging_export = Export(spark, path, {**table.schema, "part": "int"})
    version = f"{n_parts}-parts-{total_rows}-rows-{sum(stats.checksum for stats in hourly_stats):x}"
    if staging_export.version() is None:
        part_starts = {
            offset * n_parts // total_rows: stats.period
            for stats, offset in reversed([*zip(hourly_stats, row_offsets)])
        }
        df = extend(
            table.read_spread(spark, data_dir),
            part=_part_number_sql(hour_expr, sorted(part_starts.items()) or [(0, 0)]),
        )
        # Rebalance when there are many parts; otherwise every task would write a small file to each one.
        staging_export.replace(
            df.hint("rebalance", "part") if n_parts > _FEW_PARTS else df,
            version,
            ["part"],
        )
    elif staging_export.version() != version:
        raise ValueError(
            f"{path} holds a replay of other rows or batches. Use a new output folder."
        )
    return total_rows


def _part_number_sql(hour_expr: str, part_starts: Sequence[tuple[int, int]]) -> str:
    """Build SQL that finds a row's part by binary search over sorted (part number, start hour) pairs."""
    if len(part_starts) == 1:
        return str(part_starts[0][0])
    left = part_starts[: len(part_starts) // 2]
    right = part_starts[len(part_starts) // 2 :]
    return f"IF({hour_expr} < {right[0][1]}, {_part_number_sql(hour_expr, left)}, {_part_number_sql(hour_expr, right)})"


Feed = Live | Replay
