"""Joins for skewed data, where a hot key may account for a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from wickline import runtime
from wickline.functions.columns import summarise

_ROWS_PER_SALT = 256
_MAX_SALTS = 16_384
_MAX_SALTED_KEYS = 100_000

# Approximate ratio of hash table size to raw data size, for narrow rows.
_HASH_OVERHEAD = 4


def join_summary(
    df: DataFrame,
    summary: runtime.MeasuredCheckpoint,
    key: str,
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join `df` with a `summary` that has one row per key, with that key's row count in `df` as `n`.

    Broadcasts the summary if its measured size is small enough, and otherwise falls back to a salted join.
    """
    if summary.size_bytes * _HASH_OVERHEAD <= runtime.BROADCAST_BYTES.get(
        df.sparkSession
    ):
        return df.join(broadcast(summary.rows), key, how)
    return join_salted(df, summary.rows, key, salt_by, how)


def join_salted(
    df: DataFrame,
    summary: DataFrame,
    key: str,
    salt_by: str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join like `join_summary`, using a salted sort-merge join with a checkpointed `summary` of any size.

    Keys with more than 1/100,000 of the rows get salts in proportion to their row count, assigned by hashing the
    `salt_by` column. There can be at most 100,000 such keys, so their salt counts are broadcast.
    If the summary lacks the row counts of `df`, `sizes` supplies `n` per key. Estimates are fine, as they do not
    affect the result.
    """
    sizes = summary if sizes is None else sizes
    total_rows = sizes.selectExpr("nvl(sum(n), 0)").first()[0]
    hot_keys = sizes.where(f"n > {max(_ROWS_PER_SALT, total_rows // _MAX_SALTED_KEYS)}")
    salt_counts = broadcast(
        hot_keys.selectExpr(
            key, f"least(n div {_ROWS_PER_SALT} + 1, {_MAX_SALTS}) AS _salts"
        )
    )
    salted = df.join(salt_counts, key, "left").withColumn(
        "_salt", expr(f"pmod(xxhash64({salt_by}), nvl(_salts, 1))")
    )
    replicated = summary.join(salt_counts, key, "left").withColumn(
        "_salt", expr("explode(sequence(0, nvl(_salts, 1) - 1))")
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts").hint("merge"), [key, "_salt"], how)
        .drop("_salt")
    )


def join_tiled(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on a key that may be heavily skewed on both sides.

    Each side of a hot key is hashed into buckets of a few hundred rows, and each pair of buckets becomes a separate
    join key. Adaptive query execution cannot do this, since it detects skew from a task's input size, not its output.
    """
    tagged_keys = left.selectExpr(key, "true AS is_left").union(
        right.selectExpr(key, "false")
    )
    sides = {"_left": "is_left", "_right": "NOT is_left"}
    bucket_aggs = {
        name: f"count_if({predicate}) div {_ROWS_PER_SALT} + 1"
        for name, predicate in sides.items()
    }
    hot_keys = runtime.checkpoint_with_metrics(
        summarise(tagged_keys, [key], n="count(*)", **bucket_aggs).where(
            "_left > 1 OR _right > 1"
        )
    )

    def add_buckets(df: DataFrame, bucket_col: str, other_col: str) -> DataFrame:
        with_counts = join_summary(
            df.selectExpr(key, "struct(*) AS _row"), hot_keys, key, "_row", "left"
        )
        bucket_expr = f"pmod(xxhash64(_row), nvl({bucket_col}, 1)) AS {bucket_col}"
        return with_counts.selectExpr(
            "_row.*",
            bucket_expr,
            f"explode(sequence(0, nvl({other_col}, 1) - 1)) AS {other_col}",
        )

    return (
        add_buckets(left, "_left", "_right")
        .join(add_buckets(right, "_right", "_left").hint("merge"), [key, *sides])
        .drop(*sides)
    )
