"""Per-symbol settings from the watchlist."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wickline.functions.columns import extend
from wickline.sources.tables import WATCHLIST, to_ddl

# Defaults for unset values and for symbols that are not in the watchlist.
DEFAULT_MINUTES = 15
DEFAULT_TOTAL_CANDLES = 6000
DEFAULT_MIN_REQUIRED = 400

# Minimum number of candles needed to produce a feature row.
MIN_CANDLES = 50


def parse_settings(watchlist_df: DataFrame) -> DataFrame:
    """Parse intervals such as `15m` or `4h` into minutes and fill in defaults.

    Any other suffix falls back to the default interval. A value that ends in `m` or `h` without a positive
    integer is treated as a typo: `requested_minutes` is null and `is_valid` is false.
    """
    amount_expr = r"nullif(try_cast(regexp_extract(requested_interval, r'^ *([0-9]{1,4}) *[mh]\z') AS int), 0)"
    minutes_expr = f"""CASE right(requested_interval, 1)
        WHEN 'm' THEN {amount_expr} WHEN 'h' THEN 60 * {amount_expr} ELSE {DEFAULT_MINUTES} END"""
    return watchlist_df.selectExpr(
        "symbol",
        f"{minutes_expr} AS requested_minutes",
        f"({minutes_expr}) IS NOT NULL AS is_valid",
        f"IF(total_candles >= 1, total_candles, {DEFAULT_TOTAL_CANDLES}) AS total_candles",
        f"IF(min_required >= 1, min_required, {DEFAULT_MIN_REQUIRED}) AS min_required",
    )


def read_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the watchlist in `data_dir` and parse its settings."""
    return parse_settings(WATCHLIST.read(spark, data_dir))


def create_empty_settings(spark: SparkSession) -> DataFrame:
    """Create an empty DataFrame with the parsed settings schema."""
    return parse_settings(
        spark.createDataFrame([], to_ddl(WATCHLIST.schema)).where("false")
    )


@dataclass(frozen=True)
class SettingsOverrides:
    """Settings that override the watchlist for every symbol. `interval` uses the watchlist format."""

    interval: str | None = None
    total_candles: int | None = None
    min_required: int | None = None

    def columns(self, spark: SparkSession) -> dict[str, str]:
        """Return the overrides as SQL literals keyed by column name. Raise ValueError if any is invalid."""
        overrides = {
            "total_candles": self.total_candles,
            "min_required": self.min_required,
        }
        if self.interval is not None:
            query = "SELECT '' AS symbol, ? AS requested_interval, 1 AS total_candles, 1 AS min_required"
            parsed_row = parse_settings(spark.sql(query, [self.interval])).first()
            overrides["requested_minutes"] = parsed_row.requested_minutes or 0
            overrides["is_valid"] = True
        if any(value is not None and value < 1 for value in overrides.values()):
            raise ValueError(
                f"An interval looks like 15m or 4h, and counts start at 1: {self}."
            )
        return {
            name: str(value) for name, value in overrides.items() if value is not None
        }


def default_unlisted(rows: DataFrame) -> DataFrame:
    """Fill in defaults for unmatched symbols after a left join to the settings."""
    return extend(
        rows,
        requested_minutes=f"IF(is_valid IS NULL, {DEFAULT_MINUTES}, requested_minutes)",
        is_valid="coalesce(is_valid, true)",
        total_candles=f"coalesce(total_candles, {DEFAULT_TOTAL_CANDLES})",
        min_required=f"coalesce(min_required, {DEFAULT_MIN_REQUIRED})",
    )


def with_settings(rows: DataFrame, settings_df: DataFrame) -> DataFrame:
    """Left join the settings on `symbol`, using the defaults for unmatched symbols."""
    return default_unlisted(rows.join(settings_df, "symbol", "left"))
