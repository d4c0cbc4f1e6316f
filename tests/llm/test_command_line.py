"""Tests for the corpus operator CLI."""

from tests import made_up
from tests.llm.corpus import column, make_text
from wickline.llm.__main__ import main
from wickline.llm.tables import DOCUMENTS


def test_rerun_overwrites_published_output(spark, tmp_path):
    for word_counts in ([60, 3], [70]):
        docs = [
            (doc_id, make_text(n_words, doc_id))
            for doc_id, n_words in enumerate(word_counts)
        ]
        data_dir = made_up.write_source_rows(
            tmp_path / f"{len(word_counts)}-documents", DOCUMENTS, docs
        )
        main(["line_quality", data_dir, str(tmp_path / "out")], spark)
        assert (
            column(spark.read.parquet(str(tmp_path / "out")), "n_words") == word_counts
        )
