"""Parse published prediction records, each a JSON object with 14 fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickline.functions import json_text
from wickline.functions.clock import parse_iso
from wickline.functions.columns import alias_expressions
from wickline.sources.tables import PREDICTION_RECORDS, Schema

# Record fields in published order, with the Spark SQL types they are parsed to.
RECORD_SCHEMA: Schema = {
    "generated_at": "timestamp",
    "symbol": "string",
    "interval": "string",
    "data_source": "string",
    "latest_candle_time": "timestamp",
    "latest_close_price": "double",
    "prediction": "string",
    "probability_up": "double",
    "confidence_pct": "double",
    "model_type": "string",
    "walk_forward_accuracy": "double",
    "walk_forward_folds": "array<double>",
    "rows_used": "bigint",
    "disclaimer": "string",
}

_FIELD_PARSERS = {
    "string": json_text.as_string,
    "double": json_text.as_double,
    "bigint": json_text.as_bigint,
    "array<double>": json_text.as_doubles,
    "timestamp": lambda field: parse_iso(json_text.as_string(field)),
}


def parse_records(raw_df: DataFrame) -> DataFrame:
    """Add `is_valid` and the 14 typed fields.

    A record is valid if it is a single well-formed JSON object with a symbol and a parseable `generated_at`. All fields
    of an invalid record are null. In a valid record, a field that is missing or has the wrong type becomes null.
    """
    fields_ddl = ", ".join(
        f"{json_text.STRING_MARKER}{name}: string" for name in RECORD_SCHEMA
    )
    parsed_df = json_text.with_parsed_json(
        raw_df, "_raw", json_text.mark_strings("body"), f"struct<{fields_ddl}>"
    )
    field_exprs = {
        name: _FIELD_PARSERS[dtype](f"_raw.{json_text.STRING_MARKER}{name}")
        for name, dtype in RECORD_SCHEMA.items()
    }
    is_valid = f"{field_exprs['symbol']} IS NOT NULL AND {field_exprs['generated_at']} IS NOT NULL"
    return parsed_df.selectExpr("*", f"{is_valid} AS is_valid").selectExpr(
        "* EXCEPT (_raw)",
        *alias_expressions(
            {name: f"IF(is_valid, {sql}, NULL)" for name, sql in field_exprs.items()}
        ),
    )


def valid_records(raw_df: DataFrame) -> DataFrame:
    """Return `record_id`, `published_at` and the 14 parsed fields for each valid record."""
    return (
        parse_records(raw_df)
        .where("is_valid")
        .select("record_id", "published_at", *RECORD_SCHEMA)
    )


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid prediction records from `data_dir`."""
    return valid_records(PREDICTION_RECORDS.read_spread(spark, data_dir))
