"""Tests for line filtering rules and document quality metrics. The low-quality text is synthetic."""

import re
from random import Random

from tests import made_up
from tests.llm.corpus import column, documents, make_text, read_sample_table
from tests.support import assert_same_rows, to_sorted_pandas, records, run_sql, sample
from wickline.llm import queries
from wickline.llm.line_cleaning import clean_documents
from wickline.llm.tables import DOCUMENTS, LABELS


def test_removes_failing_lines_and_preserves_others(spark):
    lines = {
        "Home | News | Shop": "navigation",
        make_text(60, 1): None,
        "": None,
        "“Is it so?”\r": None,
        "We use Cookies to serve you.": "boilerplate",
        "Read more": "punctuation",
        make_text(60, 2).rstrip("."): None,
        "BUY!! NOW!! $$$.": "punctuation",
        "好的。": None,
    }
    expected_text = "\n".join(line for line, rule in lines.items() if not rule)
    result = clean_documents(documents(spark, ["\n".join(lines)])).select(
        "clean_text", "removed", "kept"
    )
    assert records(result) == [(expected_text, [*filter(None, lines.values())], True)]


def test_line_rules_ignore_whitespace_differences(spark):
    lines = {
        "Read" + " " * 20 + "more": ["punctuation"],
        "Home      |      News      |      Shop.": ["navigation"],
        make_text(20, 1).rstrip(".").replace(" ", "\t"): [],
    }
    assert column(clean_documents(documents(spark, list(lines))), "removed") == list(
        lines.values()
    )


def test_rejects_document_when_too_much_text_is_removed(spark):
    body = make_text(200, 1)[:699] + "."
    texts = [
        f"{body}\n{'x' * 300}",
        f"{body}\n{'x' * 301}",
        make_text(50, 1),
        make_text(49, 1),
        "",
        None,
    ]
    result = clean_documents(documents(spark, texts))
    assert column(result, "kept") == [True, False, True, False, False, False]
    assert column(result, "base_failed") == [False, False, False, True, True, True]


def test_quality_filter_scales_linearly_without_python_udfs_or_shuffle(
    spark, tmp_path, capsys
):
    data_dir = made_up.write_source_rows(
        tmp_path,
        DOCUMENTS,
        [(0, make_text(200_000, 1)), (1, "again " * 200_000), (2, "Yes.\n" * 50_000)],
    )
    filtered_df = (
        clean_documents(DOCUMENTS.read(spark, data_dir))
        .where("kept")
        .select("doc_id", "n_words")
    )
    filtered_df.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
    assert records(filtered_df) == [(0, 200_000)]


def test_quality_metrics_match_reference_sql_on_edge_cases(spark, tmp_path):
    parts = [
        "a ",
        "b ",
        "A ",
        "a\n",
        "\n",
        "\r",
        "\x0b",
        "\xa0",
        "\U0001f600",
        "<#>",
        "a b a ",
    ]
    texts = [
        None,
        *("".join(Random(size).choices(parts, k=size)) for size in range(120)),
    ]
    data_dir = made_up.write_source_rows(tmp_path, DOCUMENTS, list(enumerate(texts)))
    expected = run_sql(queries.load_reference_sql("quality_measures"), data_dir)
    assert_same_rows(
        queries.line_quality(spark, data_dir).select(*expected.column_names), expected
    )


def test_quality_filter_agrees_with_sample_labels(spark):
    result = (
        to_sorted_pandas(queries.line_quality(spark, sample("sf0.01")))
        .merge(read_sample_table(LABELS))
        .query("n_words >= 50")
    )
    assert (result.kept == (result.quality == 1)).mean() > 0.99
