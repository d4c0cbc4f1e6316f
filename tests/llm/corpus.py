"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

from collections.abc import Sequence
from random import Random

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tests import made_up
from tests.support import sample
from wickline.llm.tables import DOCUMENTS
from wickline.sources.tables import SourceTable

_SYLLABLES = "ba ce di fo gu ha ji ko lu me na pi ro su ta ve".split()


def words(count: int, seed: int, syllables: Sequence[str] = _SYLLABLES) -> list[str]:
    rng = Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count)]


def make_text(count: int, seed: int, syllables: Sequence[str] = _SYLLABLES) -> str:
    return " ".join(words(count, seed, syllables)).capitalize() + "."


def table(
    spark: SparkSession, source_table: SourceTable, rows: Sequence[tuple]
) -> DataFrame:
    return spark.createDataFrame(made_up.make_arrow_table(source_table, rows))


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame from `texts`, with sequential IDs starting at 0."""
    return table(spark, DOCUMENTS, list(enumerate(texts)))


def column(df: DataFrame, name: str, order_by: str = "doc_id") -> list:
    return df.select(order_by, name).toArrow().sort_by(order_by)[name].to_pylist()


def read_sample_table(
    source_table: SourceTable, scale_factor: str = "sf0.01"
) -> pd.DataFrame:
    return pd.read_parquet(source_table.path(sample(scale_factor)))
