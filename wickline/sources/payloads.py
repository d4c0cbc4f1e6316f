"""Parse price history API responses: `{"prices": [[ms, price], ...], "total_volumes": [...]}`.

Each response is one row, so its arrays are deduplicated and joined within that row without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wickline.functions.columns import alias_expressions
from wickline.functions.json_text import with_parsed_json
from wickline.functions.numeric import finite_or_null, is_finite

PARSED_ARRAY_COLUMNS = ("prices", "volumes", "price_times", "volume_times")

_CHART_DDL = "struct<prices: array<array<double>>, total_volumes: array<array<double>>>"

# Bounds of the supported timestamp range: the start of years 1 and 10000, in epoch milliseconds.
_MIN_EPOCH_MS = -62_135_596_800_000
_MAX_EPOCH_MS_EXCLUSIVE = 253_402_300_800_000


def parse_payloads(payloads_df: DataFrame) -> DataFrame:
    """Add `status`, the pair arrays `prices` and `volumes`, and their `price_times` and `volume_times` in epoch ms.

    All four arrays are null for an invalid response.
    """
    parsed_df = with_parsed_json(
        payloads_df, "_chart", "IF(http_status = 200, body, NULL)", _CHART_DDL
    )
    prices = "coalesce(_chart.prices, array())"
    volumes = "coalesce(_chart.total_volumes, array())"
    with_times_df = parsed_df.selectExpr(
        "*",
        f"{_pair_times_sql(prices)} AS _price_times",
        f"{_pair_times_sql(volumes)} AS _volume_times",
    )
    status_expr = """CASE
        WHEN http_status IS NULL THEN 'no_response'
        WHEN http_status != 200 THEN 'http_error'
        WHEN _chart IS NULL OR exists(concat(_price_times, _volume_times), ms -> ms IS NULL) THEN 'bad_body'
        WHEN size(_price_times) > 0 THEN 'ok'
        ELSE 'empty' END"""
    array_exprs = dict(
        zip(PARSED_ARRAY_COLUMNS, (prices, volumes, "_price_times", "_volume_times"))
    )
    return with_times_df.selectExpr("*", f"{status_expr} AS status").selectExpr(
        "* EXCEPT (_chart, _price_times, _volume_times)",
        *alias_expressions(
            {
                name: f"IF(status IN ('ok', 'empty'), {sql}, NULL)"
                for name, sql in array_exprs.items()
            }
        ),
    )


def _pair_times_sql(pairs: str) -> str:
    """Build SQL for each element's timestamp, or null unless it is a pair with an in-range integer timestamp."""
    is_valid_time = f"p[0] = rint(p[0]) AND p[0] >= {_MIN_EPOCH_MS} AND p[0] < {_MAX_EPOCH_MS_EXCLUSIVE}"
    return f"transform({pairs}, p -> IF(size(p) = 2 AND {is_valid_time}, bigint(p[0]), NULL))"


def _deduplicate_pairs_sql(pairs: str) -> str:
    """Build SQL that converts pairs to `(ms, i, value)` structs, keeping the first pair for each timestamp.

    The outer single-element `transform` only binds a variable, so the array is sorted once rather than per element.
    """
    points_expr = (
        f"transform({pairs}, (p, i) -> struct(bigint(p[0]) AS ms, i, p[1] AS value))"
    )
    dedup_expr = "filter(points, (p, i) -> i = 0 OR p.ms != get(points, i - 1).ms)"
    return f"transform(array(sort_array({points_expr})), points -> {dedup_expr})[0]"


_HAS_UNIQUE_TIMES = "size(array_distinct(price_times)) = size(price_times)"

# Timestamps (epoch ms) of the ticks in a parsed response that have a finite price.
PRICED_TIMES = f"""IF({_HAS_UNIQUE_TIMES},
    filter(price_times, (ms, i) -> {is_finite("prices[i][1]")}),
    filter({_deduplicate_pairs_sql("prices")}, p -> {is_finite("p.value")}).ms)"""


def tick_array_sql(keep_unusable: bool = False) -> str:
    """Build SQL for a parsed response's ticks: one per distinct timestamp in `prices`, with its volume.

    In most responses both arrays have the same unique timestamps and are simply zipped. With `keep_unusable`, an
    invalid response yields one tick with a null timestamp.
    """
    zipped_expr = "zip_with(prices, volumes, (p, v) -> struct(bigint(p[0]) AS ms, p[1] AS price, v[1] AS volume))"
    price_map, volume_map = (
        f"map_from_entries(transform({_deduplicate_pairs_sql(pairs)}, p -> struct(p.ms, p)))"
        for pairs in ("prices", "volumes")
    )
    tick_expr = "struct(p.ms AS ms, p.value AS price, v.value AS volume)"
    joined_expr = f"filter(map_values(map_zip_with({price_map}, {volume_map}, (ms, p, v) -> {tick_expr})), t -> t.ms IS NOT NULL)"
    return f"""CASE
        WHEN prices IS NULL THEN {"array(NULL)" if keep_unusable else "NULL"}
        WHEN price_times = volume_times AND {_HAS_UNIQUE_TIMES} THEN {zipped_expr}
        ELSE {joined_expr} END"""


def explode_ticks(
    parsed_df: DataFrame, *keep_cols: str, ticks: str = tick_array_sql()
) -> DataFrame:
    """Explode `ticks` into one row per tick, with `keep_cols`, `ts`, `price` and `volume`."""
    return parsed_df.selectExpr(*keep_cols, f"inline({ticks})").selectExpr(
        *keep_cols,
        "timestamp_millis(ms) AS ts",
        f"{finite_or_null('price')} AS price",
        f"{finite_or_null('volume')} AS volume",
    )


def audit_payloads(parsed_df: DataFrame) -> DataFrame:
    """Return each response's status and, if it is valid, data quality metrics for its price and volume arrays."""
    count_exprs = {
        "n_prices": "array_size(price_times)",
        "n_volumes": "array_size(volume_times)",
        "repeated_times": "array_size(price_times) - array_size(array_distinct(price_times))",
        "null_prices": "array_size(filter(prices, p -> p[1] IS NULL))",
        "missing_volumes": "array_size(array_except(price_times, volume_times))",
        "orphan_volumes": "array_size(array_except(volume_times, price_times))",
    }
    return parsed_df.selectExpr(
        "payload_id",
        "symbol",
        "status",
        *alias_expressions(
            {name: f"bigint({sql})" for name, sql in count_exprs.items()}
        ),
        "price_times = sort_array(price_times) AS is_sorted",
    )
