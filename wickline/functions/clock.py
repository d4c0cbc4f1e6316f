"""UTC time arithmetic on epoch microseconds, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from itertools import pairwise

from wickline.functions.numeric import floor_div

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

EPOCH = "timestamp_micros(0)"
MIN_TIMESTAMP = "TIMESTAMP '0001-01-01 00:00:00Z'"

_MAX_RANGES = 16


def timestamp_literal(dt: datetime) -> str:
    """Convert a datetime to a SQL timestamp literal. Naive datetimes are treated as UTC."""
    since_epoch = dt.replace(tzinfo=dt.tzinfo or UTC) - datetime.fromtimestamp(0, UTC)
    return f"timestamp_micros({since_epoch // timedelta(microseconds=1)})"


def add_micros(ts: str, micros: int | str) -> str:
    """Add `micros` microseconds to `ts`."""
    return f"timestamp_micros(unix_micros({ts}) + ({micros}))"


def micros_between(start: str, end: str) -> str:
    """Return `end - start` in microseconds."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def elapsed(start: str, end: str, unit: int) -> str:
    """Return `end - start` in whole units, rounded towards negative infinity."""
    return floor_div(micros_between(start, end), unit)


def bucket_start(ts: str, minutes: int | str, origin: str = EPOCH) -> str:
    """Floor `ts` to the start of its bucket. Buckets are `minutes` wide and aligned to `origin`."""
    return add_micros(ts, f"-pmod({micros_between(origin, ts)}, {minutes} * {MINUTE}L)")


def bucket_close(start: str, minutes: int | str) -> str:
    """Return the last millisecond of the bucket that begins at `start` and is `minutes` wide."""
    return add_micros(start, f"{minutes} * {MINUTE}L - {MILLISECOND}")


def utc_day_start(ts: str) -> str:
    """Truncate `ts` to the start of its UTC day."""
    return bucket_start(ts, DAY // MINUTE)


def epoch_day(ts: str) -> str:
    """Return the number of whole UTC days since 1970-01-01."""
    return f"int({floor_div(f'unix_micros({ts})', DAY)})"


def day_range_predicate(ts: str, epoch_days: Iterable[int]) -> str:
    """Build a pushdown predicate that covers the given days with a few literal ranges, skipping the largest gaps."""
    days = sorted(epoch_days)
    gaps = sorted(
        (gap for gap in pairwise(days) if gap[1] > gap[0] + 1),
        key=lambda gap: gap[0] - gap[1],
    )
    bounds = sorted(
        [
            *days[:1],
            *(day for gap in gaps[: _MAX_RANGES - 1] for day in gap),
            *days[-1:],
        ]
    )
    ranges = (
        f"{ts} >= timestamp_micros({first * DAY}) AND {ts} < timestamp_micros({(last + 1) * DAY})"
        for first, last in zip(bounds[::2], bounds[1::2])
    )
    return f"({' OR '.join(ranges) or 'false'})"


def utc_date(ts: str) -> str:
    """Return the UTC calendar date."""
    return f"date_from_unix_date({epoch_day(ts)})"


def weekday(ts: str) -> str:
    """Return the UTC weekday (Monday = 0, Sunday = 6)."""
    return f"weekday({utc_date(ts)})"


def minute_of_day(ts: str) -> str:
    """Return the number of whole minutes since UTC midnight."""
    return f"int(pmod(unix_micros({ts}), {DAY}) div {MINUTE})"


def format_utc(ts: str) -> str:
    """Format `ts` in UTC, truncating fractional seconds, e.g. `2025-06-30 18:05:09`."""
    seconds = floor_div(f"unix_micros({ts})", SECOND)
    return (
        f"string(timestampadd(SECOND, {seconds}, TIMESTAMP_NTZ '1970-01-01 00:00:00'))"
    )


def format_iso(ts: str) -> str:
    """Format `ts` as ISO-8601 in UTC, e.g. `2025-06-30T18:05:09+00:00`."""
    return f"concat(replace({format_utc(ts)}, ' ', 'T'), '+00:00')"


def parse_iso(text: str) -> str:
    """Parse an ISO-8601 timestamp with an offset and minute to microsecond precision; null for any other input."""
    pattern = r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
    with_seconds = rf"regexp_replace(regexp_extract({text}, r'{pattern}', 0), r'T\d\d:\d\d(?!:)', '$0:00')"
    return f"try_cast({with_seconds} AS timestamp)"
