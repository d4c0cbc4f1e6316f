"""Read standalone CSV and JSON files into the landed table schemas so the same jobs can process them."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from wickline.functions import clock

# File name without its extension. Spark reports names percent-encoded, but `+` is a literal plus sign.
_FILE_STEM = r"url_decode(replace(regexp_replace(_metadata.file_name, r'\.(csv|json)(\.\w+)?\z', ''), '+', '%2B'))"

# Increases with modification time, so a newer file is treated as the retry or correction.
_FILE_ID = "shiftleft(unix_seconds(_metadata.file_modification_time), 30) + pmod(hash(_metadata.file_path), 1 << 30)"


def candle_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from files named `<symbol>.csv`. `line_id` increases within a file, even across input splits."""
    line_id_expr = "shiftleft(_metadata.file_block_start div 1024, 33) + monotonically_increasing_id() % (1L << 33)"
    return spark.read.text(path).selectExpr(
        f"{line_id_expr} AS line_id", f"{_FILE_STEM} AS symbol", "value AS line"
    )


def chart_payload_files(spark: SparkSession, path: str) -> DataFrame:
    """Read price history responses named `<symbol>_<lookback days>.json` as a single run at the current time.

    Symbols may be percent-encoded, and must be if they contain a slash. A leading `@` is stripped; it stops Spark from
    treating names that start with `_` or `.` as hidden files. Unreadable files are treated as missing.
    """
    encoded_symbol = rf"regexp_replace({_FILE_STEM}, r'^@|_\d+\z', '')"
    files_df = spark.read.options(
        ignoreCorruptFiles=True, ignoreMissingFiles=True
    ).text(path, wholetext=True)
    return files_df.selectExpr(
        f"{_FILE_ID} AS payload_id",
        f"coalesce(try_url_decode(replace({encoded_symbol}, '+', '%2B')), {encoded_symbol}) AS symbol",
        f"{clock.timestamp_literal(datetime.now(UTC).replace(microsecond=0))} AS run_at",
        rf"try_cast(regexp_extract({_FILE_STEM}, r'_(\d+)\z') AS int) AS lookback_days",
        "_metadata.file_modification_time AS fetched_at",
        "200 AS http_status",
        "value AS body",
    )


def prediction_record_files(spark: SparkSession, path: str) -> DataFrame:
    """Read prediction records stored as one JSON document per file."""
    return spark.read.text(path, wholetext=True).selectExpr(
        f"{_FILE_ID} AS record_id",
        "_metadata.file_modification_time AS published_at",
        "value AS body",
    )
