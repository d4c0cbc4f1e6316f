"""Turn a raw corpus into training tokens: filter toxic text, deduplicate, decontaminate, redact PII, and tokenize.

Each stage takes the previous stage's output and the corpus directory, which holds the labels and benchmark tables.
All stages but the last return the `documents` schema; extra columns are dropped, and empty input gives empty output.
Null or empty text passes every filter unchanged and produces no tokens. Rows are deduplicated by ID.
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length

from wickline import runtime
from wickline.llm import (
    decontamination,
    near_duplicates,
    personal_data,
    queries,
    toxicity,
)
from wickline.llm.batches import text_or_empty
from wickline.llm.byte_bpe import ByteBpe
from wickline.llm.tables import BENCHMARK, DOCUMENTS
from wickline.session import get_or_create_session
from wickline.stores.export import publish, get_published_version


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a predicted toxicity probability above 0.5."""
    return toxicity.drop_toxic(
        docs.select(*DOCUMENTS.schema), queries.train_toxicity_model(spark, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate group (80% similarity on five-word shingles)."""
    return near_duplicates.drop_near_duplicates(docs.select(*DOCUMENTS.schema))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    return decontamination.drop_contaminated(
        docs.select(*DOCUMENTS.schema), BENCHMARK.read(spark, sf_dir)
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """With placeholders for personal data, and `n_chars` changed by as much as that changes each text."""
    docs = docs.select(*DOCUMENTS.schema)
    redacted = personal_data.redact(
        docs.withColumn("n_chars", col("n_chars") - _length()), personal_data.fit(docs)
    )
    return redacted.withColumn("n_chars", col("n_chars") + _length())


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `token_ids`, with digests of the IDs and of the decoded bytes."""
    return queries.token_digests(ByteBpe(), docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("byte_bpe", tokenize),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run all stages on `documents`. Each publishes Parquet to a subdirectory of `output_dir` for the next to read.

    Rerunning with the same `run_id` skips completed stages. Any other run overwrites every stage's output,
    so use a new `run_id`, or omit it, when the corpus changes.
    """
    base_dir = runtime.resolve_output_dir(spark, output_dir)
    docs = DOCUMENTS.read(spark, sf_dir)
    resuming = run_id is not None
    for name, stage in STAGES:
        path = f"{base_dir}/{name}"
        resuming = resuming and get_published_version(spark, path) == run_id
        if not resuming:
            publish(stage(spark, docs, sf_dir), path, version=run_id)
        docs = spark.read.parquet(path)
    return docs


def _length() -> Column:
    return length(text_or_empty())


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "sf_dir",
        metavar="INPUT",
        help="folder with the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "output_dir", metavar="OUTPUT", help="folder for the stages' results"
    )
    parser.add_argument(
        "--run-id",
        help="a name for this run, by which it can be resumed after a failure",
    )
    options = parser.parse_args()
    run(get_or_create_session(), options.sf_dir, options.output_dir, options.run_id)
