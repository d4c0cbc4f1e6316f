"""Tests for joins with a heavily skewed join key."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import assert_same_rows, to_sorted_pandas
from wickline.llm.hot_keys import join_tiled
from wickline.runtime import BROADCAST_BYTES, session_settings

MULTI_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": "12",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
def test_tiled_join_matches_inner_join_and_spreads_hot_key_across_partitions(
    spark, limit, broadcast_bytes
):
    limit(BROADCAST_BYTES, broadcast_bytes)
    left = spark.range(900).selectExpr(
        "IF(id < 800, 0, nullif(id % 7, 6)) AS key", "id div 2 AS n"
    )
    right = spark.range(600).selectExpr(
        "IF(id < 550, 0, nullif(id % 9, 6)) AS key", "id AS other"
    )
    with session_settings(spark, MULTI_PARTITION_CONF):
        joined = (
            join_tiled(left, right, "key")
            .withColumn("task", spark_partition_id())
            .toArrow()
        )
    assert_same_rows(joined.drop_columns("task"), left.join(right, "key"))
    assert to_sorted_pandas(joined).task.value_counts(normalize=True).max() < 0.4
