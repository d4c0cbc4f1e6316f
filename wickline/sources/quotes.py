"""Parse live price API responses: `{"<asset>": {"usd": 1.5, "usd_24h_change": -0.2}, ...}`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickline.functions.columns import deduplicate_by_rank
from wickline.functions.json_text import (
    STRING_MARKER,
    as_double,
    as_string,
    as_struct,
    mark_strings,
    with_parsed_json,
)
from wickline.sources.tables import SPOT_QUOTES


def parse_quotes(responses_df: DataFrame) -> DataFrame:
    """Return one row per response and asset with a numeric `usd`. For duplicate JSON keys, the last entry is used."""
    parsed_df = with_parsed_json(
        responses_df, "_members", mark_strings("body"), "map<string, string>"
    )
    entries_df = parsed_df.selectExpr(
        "quote_id",
        "fetched_at",
        "map_entries(_members) AS entries",
        "map_keys(_members) AS names",
    )
    dedup_expr = """IF(
        size(array_distinct(names)) = size(names),
        entries,
        filter(entries, (entry, i) -> NOT array_contains(slice(names, i + 2, size(names)), entry.key)))"""
    exploded_df = entries_df.selectExpr(
        "quote_id", "fetched_at", f"inline({dedup_expr}) AS (name, member)"
    )
    quote_expr = as_struct("member", "usd", "usd_24h_change")
    return (
        exploded_df.selectExpr("*", f"explode(array({quote_expr})) AS quote")
        .selectExpr(
            "quote_id",
            f"{as_string('name')} AS asset",
            "fetched_at",
            f"{as_double(f'quote.{STRING_MARKER}usd')} AS usd",
            f"{as_double(f'quote.{STRING_MARKER}usd_24h_change')} AS usd_24h_change",
        )
        .where("usd IS NOT NULL")
    )


def read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the live price responses in `data_dir` and parse them into quotes."""
    return parse_quotes(SPOT_QUOTES.read_spread(spark, data_dir))


def get_latest_quotes(quotes_df: DataFrame) -> DataFrame:
    """Return each asset's most recently fetched quote and its quote count. Also supports streaming DataFrames."""
    return deduplicate_by_rank(
        quotes_df, ["asset"], "struct(fetched_at, quote_id)", n_quotes="count(*)"
    )
