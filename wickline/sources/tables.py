"""The landed input tables and their declared schemas. Each is stored as Parquet at `<data_dir>/<name>.parquet`."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickline import folders
from wickline.functions import clock
from wickline.functions.columns import extend, summarise

Schema = Mapping[str, str]

# The ten candle columns, in the order they appear in candle files.
CANDLE_SCHEMA: Schema = {
    "open_time": "timestamp",
    "open": "double",
    "high": "double",
    "low": "double",
    "close": "double",
    "volume": "double",
    "close_time": "timestamp",
    "num_trades": "bigint",
    "taker_buy_base": "double",
    "taker_buy_quote": "double",
}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def arrow_schema(schema: Schema) -> pa.Schema:
    """Convert the schema to the Arrow schema that Spark expects an Arrow function to return."""
    return to_arrow_schema(StructType.fromDDL(to_ddl(schema)))


@dataclass(frozen=True)
class SourceTable:
    """An input table whose first column is its ID.

    `arrival` names the arrival timestamp column and `text` the raw text column, if any. If `since` is set, reads
    return only the rows that arrived at or after that time.
    """

    name: str
    schema: Schema
    arrival: str | None = None
    text: str | None = None
    since: datetime | None = None

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self.arrived(
            spark.read.schema(to_ddl(self.schema)).parquet(self.path(data_dir)),
            self.since,
        )

    def read_spread(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with enough partitions to parse `text` in parallel, as parsing costs far more than a shuffle.

        Text compresses so well that a table with few files would leave most cores idle. Such a table is
        repartitioned by its ID column; one with at least one file per core is parsed without a shuffle.
        """
        df = self.read(spark, data_dir)
        num_cores = spark.sparkContext.defaultParallelism
        has_few_files = (
            self.text and folders.size(spark, self.path(data_dir)).files < num_cores
        )
        return df.repartition(num_cores, df.columns[0]) if has_few_files else df

    def arrived(
        self, df: DataFrame, start: datetime | None, end: datetime | None = None
    ) -> DataFrame:
        """Filter to rows with an arrival time in `[start, end)`. A bound of None is ignored."""
        filtered_df = (
            df.where(f"{self.arrival} >= {clock.timestamp_literal(start)}")
            if start
            else df
        )
        return (
            filtered_df.where(f"{self.arrival} < {clock.timestamp_literal(end)}")
            if end
            else filtered_df
        )

    def tally(self, df: DataFrame, period: str) -> list[Row]:
        """Collect `n_rows` and an ID `checksum` per value of `period`, a SQL expression that buckets arrival times."""
        checksum_expr = (
            f"bit_xor(shiftrightunsigned(xxhash64({next(iter(self.schema))}), 1))"
        )
        stats_df = summarise(
            extend(df, period=period),
            ["period"],
            n_rows="count(*)",
            checksum=checksum_expr,
        )
        return sorted(stats_df.collect())

    def deliveries_at(
        self, df: DataFrame, boundaries: Sequence[datetime]
    ) -> dict[str, DataFrame]:
        """Split `df` into consecutive batches by arrival time; each timestamp in `boundaries` starts a new batch.

        Each batch's label encodes its time range, row count and checksum, so it changes only when that batch does.
        """
        batch_stats = self.tally(df, delivery_number_sql(self.arrival, boundaries))
        fingerprints = {
            stats.period: f"{stats.n_rows}-rows-{stats.checksum:x}"
            for stats in batch_stats
        }
        batches = {}
        for batch_number, (start, end) in enumerate(
            pairwise([None, *sorted(boundaries), None]), 1
        ):
            time_range = "-to-".join(
                f"{bound:%Y%m%dT%H%M%S}" if bound else "any" for bound in (start, end)
            )
            batches[f"{time_range}-{fingerprints.get(batch_number, 'empty')}"] = (
                self.arrived(df, start, end)
            )
        return batches

    def deliveries(self, df: DataFrame, max_batches: int) -> list[DataFrame]:
        """Split `df` by arrival time into up to `max_batches` consecutive, similarly sized, hour-aligned batches."""
        percentiles = ", ".join(f"{i / max_batches}D" for i in range(max_batches))
        epoch_hours = df.selectExpr(
            f"percentile(unix_seconds({self.arrival}) div 3600, array({percentiles}))"
        ).first()[0]
        boundaries = sorted(
            {
                datetime.fromtimestamp(int(hour) * 3600, UTC)
                for hour in (epoch_hours or [])[1:]
            }
        )
        return [
            self.arrived(df, start, end)
            for start, end in pairwise([None, *boundaries, None])
        ]


def delivery_number_sql(arrival_col: str, boundaries: Sequence[datetime]) -> str:
    """Build SQL that maps an arrival time to its 1-based batch number."""
    return " + ".join(
        [
            "1",
            *(
                f"int({arrival_col} >= {clock.timestamp_literal(boundary)})"
                for boundary in boundaries
            ),
        ]
    )


WATCHLIST = SourceTable(
    "watchlist",
    {
        "symbol": "string",
        "asset": "string",
        "requested_interval": "string",
        "total_candles": "int",
        "min_required": "int",
    },
)
PRICE_TICKS = SourceTable(
    "price_ticks",
    {
        "tick_id": "bigint",
        "symbol": "string",
        "ts": "timestamp",
        "price": "double",
        "volume": "double",
        "received_at": "timestamp",
    },
    arrival="received_at",
)
CHART_PAYLOADS = SourceTable(
    "chart_payloads",
    {
        "payload_id": "bigint",
        "symbol": "string",
        "run_at": "timestamp",
        "lookback_days": "int",
        "fetched_at": "timestamp",
        "http_status": "int",
        "body": "string",
    },
    arrival="fetched_at",
    text="body",
)
CANDLE_FEED = SourceTable(
    "candle_feed",
    {
        "candle_id": "bigint",
        "symbol": "string",
        **CANDLE_SCHEMA,
        "received_at": "timestamp",
    },
    arrival="received_at",
)
CANDLE_LINES = SourceTable(
    "candle_lines",
    {"line_id": "bigint", "symbol": "string", "line": "string"},
    text="line",
)
SPOT_QUOTES = SourceTable(
    "spot_quotes",
    {"quote_id": "bigint", "fetched_at": "timestamp", "body": "string"},
    arrival="fetched_at",
    text="body",
)
PREDICTION_RECORDS = SourceTable(
    "prediction_records",
    {"record_id": "bigint", "published_at": "timestamp", "body": "string"},
    arrival="published_at",
    text="body",
)
