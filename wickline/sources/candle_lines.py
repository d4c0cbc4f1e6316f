"""Parse and validate lines from candle CSV files.

Spark's CSV reader accepts `Infinity`, `1d` and timestamps without an offset, and cannot distinguish a
repeated header from a corrupt record, so each line is validated against a strict regex instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wickline.functions.columns import alias_expressions
from wickline.sources.tables import CANDLE_SCHEMA

# Regex for each column type. In numeric columns, an empty field and NaN both mean null.
_FIELD_PATTERNS = {
    "timestamp": r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?[+-]\d\d:\d\d",
    "double": r"(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN)?",
    "bigint": r"(?:\d++|NaN)?",
}
_LINE_PATTERN = ",".join(
    rf"\s*+{_FIELD_PATTERNS[dtype]}\s*+" for dtype in CANDLE_SCHEMA.values()
)
_WHITESPACE = r"' \t\n\r\u000B\u000C'"


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add `status` (blank, header, ok or bad) and the ten candle columns, which are null unless the status is ok."""
    trimmed_exprs = {
        name: f"btrim(_fields[{index}], {_WHITESPACE})"
        for index, name in enumerate(CANDLE_SCHEMA)
    }
    cast_exprs = {
        name: f"try_cast(nullif({trimmed_exprs[name]}, 'NaN') AS {dtype})"
        for name, dtype in CANDLE_SCHEMA.items()
    }
    # The explode calls block predicate pushdown, so a downstream status filter does not repeat the regex and casts.
    split_df = lines_df.selectExpr(
        "*",
        rf"explode(array(IF(line RLIKE r'^{_LINE_PATTERN}\z', split(line, ','), NULL))) AS _fields",
    )
    typed_df = split_df.selectExpr(
        "*",
        f"explode(array(struct({', '.join(alias_expressions(cast_exprs))}))) AS _candle",
    )
    is_valid = f"""_candle.open_time IS NOT NULL AND _candle.close_time IS NOT NULL
        AND (_candle.num_trades IS NOT NULL OR {trimmed_exprs["num_trades"]} IN ('', 'NaN'))"""
    status_expr = rf"""CASE
        WHEN {is_valid} THEN 'ok'
        WHEN line IS NULL OR line RLIKE r'^\s*\z' THEN 'blank'
        WHEN line RLIKE r'^\s*open_time\s*(,|\z)' THEN 'header'
        ELSE 'bad' END"""
    return typed_df.selectExpr("*", f"{status_expr} AS status").selectExpr(
        "* EXCEPT (_fields, _candle)",
        *alias_expressions(
            {name: f"IF(status = 'ok', _candle.{name}, NULL)" for name in CANDLE_SCHEMA}
        ),
    )
