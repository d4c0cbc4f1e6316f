"""Tests that operators with a shuffle return the same rows after executor loss."""

import pytest

from tests.llm.corpus import documents, make_text
from tests.llm.test_odd_input import OPERATORS
from tests.support import assert_same_rows
from wickline import runtime


def simulate_executor_loss(spark):
    """Unregister all shuffle outputs and drop all cached blocks, as Spark does when executors are lost."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


@pytest.mark.parametrize(
    "name", ["extraction", "contamination", "likelihood", "urls", "duplicates"]
)
def test_recovers_from_executor_loss_after_each_checkpoint_and_after_completion(
    spark, monkeypatch, name
):
    docs = documents(
        spark,
        [f"{make_text(99, seed % 4)} {make_text(2, seed % 8)}" for seed in range(12)],
    )
    expected = OPERATORS[name](docs).toArrow()
    original_checkpoint = runtime.checkpoint

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    monkeypatch.setattr(runtime, "checkpoint", checkpoint_with_executor_loss)
    result = OPERATORS[name](docs)
    assert_same_rows(result, expected)
    simulate_executor_loss(spark)
    assert_same_rows(result, expected)
