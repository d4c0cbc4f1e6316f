"""Projections and aggregations over named SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Return `expression AS name` for each entry."""
    return [f"{sql} AS `{name}`" for name, sql in expressions.items()]


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Backtick-quote column names so that names like `interval` are not parsed as SQL keywords."""
    return [f"`{name}`" for name in names]


def extend(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Append the given columns, dropping any existing columns with the same names."""
    retained_cols = [name for name in rows.columns if name not in expressions]
    return rows.selectExpr(
        *quote_identifiers(retained_cols), *alias_expressions(expressions)
    )


def cast_to_schema(rows: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select the columns of `schema` in order and cast them to its types."""
    return rows.selectExpr(
        *alias_expressions(
            {name: f"CAST(`{name}` AS {dtype})" for name, dtype in schema.items()}
        )
    )


def summarise(rows: DataFrame, keys: Iterable[str], /, **aggregates: str) -> DataFrame:
    """Group by `keys` and compute the given aggregates."""
    return rows.groupBy(*keys).agg(*map(expr, alias_expressions(aggregates)))


def deduplicate_by_rank(
    rows: DataFrame, keys: Iterable[str], rank: str, /, **aggregates: str
) -> DataFrame:
    """Return the row with the highest `rank` for each key, plus aggregates over all rows with that key.

    Unlike a ranking window, this partially aggregates before the shuffle, so it handles heavily skewed keys.
    """
    keys = list(keys)
    value_cols = quote_identifiers(
        name for name in rows.columns if name not in keys and name not in aggregates
    )
    deduped = summarise(
        rows,
        keys,
        _best=f"max_by(struct({', '.join(value_cols)}), {rank})",
        **aggregates,
    )
    return deduped.selectExpr(*keys, "_best.*", *aggregates)
