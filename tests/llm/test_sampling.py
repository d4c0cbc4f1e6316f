"""Tests for stratified sampling of labelled texts with duplicate IDs."""

from tests.llm.corpus import make_text, table
from wickline.llm.sampling import SampleSize, stratified_sample
from wickline.llm.tables import DOCUMENTS


def test_duplicate_ids_are_sampled_once_without_displacing_others(spark):
    rows = [(doc_id, make_text(10, doc_id)) for doc_id in range(10)]
    labels_df = table(spark, DOCUMENTS, rows).selectExpr("doc_id", "0 AS label")
    sampled = stratified_sample(
        table(spark, DOCUMENTS, rows * 50), labels_df, SampleSize(10, 1 << 20)
    )
    assert sorted(sampled.texts.to_pylist()) == sorted(text for _, text in rows)
