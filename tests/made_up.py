"""Builders for small source tables used in tests. All symbols, prices and records are synthetic."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from wickline.sources.tables import SourceTable

START = datetime(2024, 1, 1, tzinfo=UTC)
START_MS = int(START.timestamp()) * 1000

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(minutes: float) -> datetime:
    """Return the timestamp `minutes` after `START`."""
    return START + timedelta(minutes=minutes)


def make_arrow_table(table: SourceTable, rows: Sequence[dict | tuple]) -> pa.Table:
    """Build an Arrow table with the source schema from dicts or positional tuples. Omitted columns are null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.schema.items()}
    )
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(table.schema, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, schema)


def write_source_rows(
    data_dir: Path, table: SourceTable, rows: Sequence[dict | tuple] = ()
) -> str:
    """Append the rows to a source table in `data_dir` as one Parquet file, and return `data_dir` as a string."""
    path = Path(table.path(str(data_dir)))
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), path / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def random_walk(count: int, seed: int, reversal: float = 0.0) -> np.ndarray:
    """Generate close prices starting near 100, whose log returns are AR(1) with coefficient `-reversal`."""
    log_returns = np.random.default_rng(seed).normal(0, 0.01, count)
    for i in range(1, count):
        log_returns[i] -= reversal * log_returns[i - 1]
    return 100 * np.exp(log_returns.cumsum())


def bars(
    symbol: str, closes: Sequence[float], first_id: int = 0, interval_minutes: int = 60
) -> list[dict]:
    """Build exchange OHLCV bars with the given closes, fixed open/high/low offsets and increasing volume."""
    return [
        {
            "candle_id": first_id + i,
            "symbol": symbol,
            "open_time": at(interval_minutes * i),
            "open": close - 0.5,
            "high": close + 1,
            "low": close - 1,
            "close": close,
            "volume": 10 + i,
            "close_time": at(interval_minutes * (i + 1)) - timedelta(milliseconds=1),
            "num_trades": 1,
            "taker_buy_base": (10 + i) / 2,
            "taker_buy_quote": 1,
            "received_at": at(interval_minutes * (i + 1)),
        }
        for i, close in enumerate(map(float, closes))
    ]


def make_payload(
    payload_id: int,
    symbol: str,
    days: int,
    prices: Sequence[float],
    step: int = 60,
    **overrides,
) -> dict:
    """Build a successful chart API response with one price every `step` minutes."""
    timestamps_ms = [START_MS + i * step * 60_000 for i in range(len(prices))]
    volumes = [[timestamp_ms, 10 + i] for i, timestamp_ms in enumerate(timestamps_ms)]
    body = json.dumps(
        {
            "prices": list(zip(timestamps_ms, map(float, prices))),
            "total_volumes": volumes,
        }
    )
    response = {
        "payload_id": payload_id,
        "symbol": symbol,
        "lookback_days": days,
        "http_status": 200,
        "body": body,
    }
    return response | {"run_at": START, "fetched_at": START} | overrides


def make_record(
    record_id: int,
    symbol: str,
    generated: float,
    published: float | None = None,
    **fields,
) -> dict:
    """Build a published prediction record. `generated` and `published` are minutes after `START`."""
    body = json.dumps(
        {"generated_at": at(generated).isoformat(), "symbol": symbol, **fields},
        indent=2,
    )
    return {
        "record_id": record_id,
        "published_at": at(generated if published is None else published),
        "body": body,
    }
