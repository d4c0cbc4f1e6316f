"""Strict JSON parsing on top of `from_json`.

`from_json` alone is too permissive for raw responses: it returns partial results for a truncated
body, ignores text after the first value, and gives the same result for `12` and `"12"` in a string field.
"""

from __future__ import annotations

import re
import secrets

from pyspark.sql import DataFrame

from wickline.functions.numeric import finite_or_null

STRING_MARKER = "_"

_SENTINEL = secrets.token_hex(8)
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'
_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'damage'
)"""


def with_parsed_json(df: DataFrame, name: str, text: str, schema: str) -> DataFrame:
    """Parse `text` into column `name`; null unless it is exactly one complete JSON object that matches `schema`.

    The text is wrapped in an array between two random sentinels, so truncated or trailing content fails validation.
    The single-element `inline` blocks pushdown of downstream filters, which would otherwise parse the text again.
    """
    sentinel = f'{{"seal":"{_SENTINEL}"}}'
    item_schema = re.sub("^struct<", "struct<seal: string, ", schema)
    parsed = f"""from_json(
        concat('{{"items":[{sentinel},', {text}, ',{sentinel}]}}'), 'items array<{item_schema}>, damage string', {_STRICT_JSON_OPTIONS}
    )"""
    has_sentinels = f"size(_items) = 3 AND get(_items, 0)['seal'] = '{_SENTINEL}' AND get(_items, 2)['seal'] = '{_SENTINEL}'"
    validated = f"IF(_damage IS NULL AND {has_sentinels}, _items[1], NULL)"
    return df.selectExpr(
        "*", f"inline(array({parsed})) AS (_items, _damage)"
    ).selectExpr("* EXCEPT (_items, _damage)", f"{validated} AS {name}")


def mark_strings(text: str) -> str:
    """Prefix every JSON string, including member names, with `STRING_MARKER`.

    Members can then be read as plain text without losing their JSON type, and a type mismatch
    invalidates only that member. The `as_...` functions below expect marked text.
    """
    return f"""regexp_replace({text}, r'{_STRING_TOKEN}', '"{STRING_MARKER}$1"')"""


def as_string(member: str) -> str:
    """Return the decoded string; null for any other JSON value."""
    return f"IF(startswith({member}, '{STRING_MARKER}'), substr({member}, 2), NULL)"


def as_double(member: str) -> str:
    """Parse a number as a finite double; null for any other JSON value."""
    return finite_or_null(f"try_cast({member} AS double)")


def as_bigint(member: str) -> str:
    """Parse a number with no fraction or exponent as a bigint; null for any other JSON value."""
    return f"try_cast({member} AS bigint)"


def as_doubles(member: str) -> str:
    """Parse an array of numbers and nulls; null for any other JSON value."""
    return rf"IF({member} RLIKE r'^\[[-+.,\deEnul\s]*\]\z', from_json({member}, 'array<double>'), NULL)"


def as_struct(member: str, *names: str) -> str:
    """Parse an object into a struct of the named members, keeping string markers; null for any other JSON value."""
    schema = ", ".join(f"{STRING_MARKER}{name} string" for name in names)
    return f"IF(startswith({member}, '{{'), from_json({member}, '{schema}'), NULL)"
