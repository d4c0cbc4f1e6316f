"""Size-limited stratified sampling of labelled texts for classifier training."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, row_number, xxhash64

from wickline.functions.columns import summarise
from wickline.llm.batches import text_or_empty


class SampleSize(NamedTuple):
    """Maximum row count and total text bytes of a sample. Both limits are split evenly across labels."""

    rows: int
    text_bytes: int


class Sample(NamedTuple):
    """Full texts in deterministic order. Text `i` has label `names[labels[i]]` and represents `weights[i]` rows."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray
    names: list


def stratified_sample(docs: DataFrame, labels: DataFrame, size: SampleSize) -> Sample:
    """Sample the documents present in `labels` (`doc_id`, `label`) by ID hash, stratified by label.

    IDs are sampled before joining to the texts, so unsampled text is never shuffled. Null IDs and labels are
    dropped, as is any text larger than a quarter of its label's byte budget. Rows are deduplicated by ID before
    the shuffle, so a hot key cannot overload a task or dominate the sample.
    """
    labels = labels.select("doc_id", "label").dropna()
    label_counts = (
        labels.groupBy("label").count().limit(size.rows + 1).toArrow().sort_by("label")
    )
    label_names = label_counts["label"].to_pylist()
    totals = label_counts["count"].to_numpy()
    if len(label_names) > size.rows:
        raise ValueError(f"A sample of {size.rows} rows cannot hold every label.")
    rows_per_label, bytes_per_label = (
        limit // max(len(label_names), 1) for limit in size
    )

    uniform_hash = xxhash64("doc_id") / 2.0**64 + 0.5
    label_window = (
        Window.partitionBy("label")
        .orderBy(uniform_hash)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Downsample to about twice the required rows so a frequent label does not create a skewed partition.
    candidates = labels.join(
        broadcast(docs.sparkSession.createDataFrame(label_counts)), "label"
    )
    candidates = candidates.where(
        uniform_hash * col("count") <= 2 * rows_per_label + 20
    ).distinct()
    sampled_ids = candidates.withColumn("place", row_number().over(label_window)).where(
        f"place <= {rows_per_label}"
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_ids), "doc_id"
    )
    eligible_texts = texts.where(f"4 * bigint(octet_length(text)) <= {bytes_per_label}")
    deduplicated = summarise(
        eligible_texts, ["doc_id", "label", "place"], text="max(text)"
    )
    deduplicated = deduplicated.withColumn(
        "n_bytes", F.sum(octet_length("text")).over(label_window)
    )
    table = (
        deduplicated.where(f"n_bytes <= {bytes_per_label}")
        .select("place", "label", "text")
        .toArrow()
    )
    table = table.sort_by([(name, "ascending") for name in table.column_names])

    label_ids = np.array(
        [label_names.index(label) for label in table["label"].to_pylist()], int
    )
    weights = totals[label_ids] / np.bincount(label_ids)[label_ids]
    return Sample(table["text"].combine_chunks(), label_ids, weights, label_names)
