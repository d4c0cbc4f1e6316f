"""Tests for every operator on nulls, empty and very long text, duplicate rows, column name conflicts and empty input."""

import pytest
from pyspark.sql.functions import col, concat, lit

from tests.llm.corpus import make_text, table
from tests.support import to_sorted_pandas
from wickline.llm import language, likelihood, line_cleaning, personal_data, toxicity
from wickline.llm.byte_bpe import ByteBpe
from wickline.llm.decontamination import measure_contamination
from wickline.llm.near_duplicates import find_duplicate_groups
from wickline.llm.page_differencing import extract_text
from wickline.llm.positional_index import PositionalIndex
from wickline.llm.tables import DOCUMENTS
from wickline.llm.url_filter import classify_pages

ROWS = [(1, make_text(60, 1), "x")] * 2 + [
    (2, None, "x"),
    (3, "", None),
    (4, make_text(60_000, 2), "y"),
    (5, "\0 \n"),
    (None, "no id"),
    (),
]
CONFLICTING_COLUMNS = "score Kept n label place row key chunk word host rule spans share lang_pred token_ids n_words a.b".split()


def as_pages(docs):
    return docs.withColumns(
        {
            "page_id": col("doc_id"),
            "url": concat(lit("http://a/"), "text"),
            "html": col("text"),
        }
    )


OPERATORS = {
    "extraction": lambda docs: extract_text(as_pages(docs)).selectExpr(
        "page_id", "text"
    ),
    "contamination": lambda docs: measure_contamination(
        PositionalIndex.build(docs), docs.withColumn("item_id", col("doc_id"))
    ).select("doc_id", "n_hit"),
    "language": lambda docs: language.identify_language(
        docs, language.fit(docs)
    ).select("doc_id", "lang_pred"),
    "tokens": lambda docs: ByteBpe()
    .encode(docs)
    .selectExpr("doc_id", "size(token_ids)"),
    "toxicity": lambda docs: toxicity.score(
        docs, toxicity.fit(docs, docs.withColumn("toxic", col("doc_id") % 2))
    ).select("doc_id", "toxicity"),
    "personal data": lambda docs: personal_data.find_spans(
        docs, personal_data.fit(docs)
    ).selectExpr("doc_id", "size(spans)"),
    "likelihood": lambda docs: likelihood.score(docs, likelihood.fit(docs)).select(
        "doc_id", "score"
    ),
    "urls": lambda docs: classify_pages(
        as_pages(docs).withColumn("bad", col("doc_id") > 2)
    ).select("page_id", "verdict"),
    "quality": lambda docs: line_cleaning.clean_documents(docs).select(
        "doc_id", "kept"
    ),
    "duplicates": lambda docs: find_duplicate_groups(docs).select("doc_id", "kept"),
}


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd rows", "no rows"])
@pytest.mark.parametrize("name", OPERATORS)
def test_returns_one_non_null_result_per_row(spark, name, rows):
    docs = table(spark, DOCUMENTS, rows).withColumns(
        {column: lit("clash") for column in CONFLICTING_COLUMNS}
    )
    result = to_sorted_pandas(OPERATORS[name](docs).toDF("id", "value"), "id")
    assert result.id.fillna(0).tolist() == [1, 1, 2, 3, 4, 5, 0, 0][: len(rows)]
    assert result.value.notna().all() and "clash" not in result.value.tolist()
    if rows:
        original, duplicate, null, empty = result.value[:4]
        assert (original, null) == pytest.approx((duplicate, empty))
