"""Tests for the positional index, checked against a brute-force scan, and for the contamination report."""

from random import Random

import pytest

from tests.llm.corpus import documents, make_text, table
from tests.support import assert_same_rows, records, run_sql, sample
from wickline.llm import queries
from wickline.llm.decontamination import measure_contamination, drop_contaminated
from wickline.llm.positional_index import QUERY_BLOCK_BYTES, PositionalIndex
from wickline.llm.tables import BENCHMARK, DOCUMENTS


def find_occurrences(text, phrase, slop):
    for start in (pos for pos, word in enumerate(text) if word == phrase[0]):
        remaining = iter(range(start, min(start + len(phrase) + slop, len(text))))
        positions = [
            next((pos for pos in remaining if text[pos] == word), None)
            for word in phrase
        ]
        if None not in positions:
            yield range(start, positions[-1] + 1)


@pytest.mark.parametrize(("slop", "block_bytes"), [(0, 1 << 20), (2, 200)])
def test_search_matches_brute_force_scan(spark, tmp_path, limit, slop, block_bytes):
    limit(QUERY_BLOCK_BYTES, block_bytes)
    rng = Random(1)
    texts = [
        rng.choices("abcde", [9, 5, 3, 2, 1], k=rng.randint(0, 40)) for _ in range(60)
    ]
    items = [rng.choices("abcdez", k=size) for size in (0, 1, 2, 3, 4, 4, 5, 9, 20)]
    expected = {
        (doc_id, str(item_id), len(span) == min(len(item), 4), pos)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for start in range(max(len(item) - 3, bool(item)))
        for span in find_occurrences(text, item[start : start + 4], slop)
        for pos in span
    }
    PositionalIndex.build(
        documents(spark, [*map(" ".join, texts)]), str(tmp_path / "index")
    )
    benchmark = table(spark, BENCHMARK, [*enumerate(map(" ".join, items))])
    matches = (
        PositionalIndex(spark, str(tmp_path / "index"))
        .search(benchmark, window=4, slop=slop)
        .collect()
    )
    actual = [
        (row.doc_id, row.item_id, row.exact, pos)
        for row in matches
        for pos in range(row.start, row.end)
    ]
    assert sorted(actual) == sorted(expected)


def test_matching_ignores_punctuation_and_lowercases_only_ascii(spark):
    benchmark = table(
        spark,
        BENCHMARK,
        [
            (10, "Élan, X9!"),
            (9, "x9 end"),
            (9, "x9 end"),
            (None, "secret"),
            (1, None),
            (2, "?"),
        ],
    )
    docs = documents(spark, ["so_Élan\n[x9]END", "élan x9", "end a secret", None])
    report = measure_contamination(PositionalIndex.build(docs), benchmark).drop("spans")
    assert records(report, "doc_id") == [
        (0, 4, 3, ["10", "9"], True),
        (1, 2, 0, [], False),
        (2, 3, 1, [], True),
        (3, 0, 0, [], False),
    ]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 4


def test_drops_long_document_ending_in_benchmark_quote(spark):
    quote = "one two three four five six seven eight nine ten"
    rows = [
        (0, "filler " * 500_000 + quote),
        (1, quote.removesuffix("ten")),
        (None, quote),
    ]
    clean_df = drop_contaminated(
        table(spark, DOCUMENTS, rows), table(spark, BENCHMARK, [(1, f"zero {quote}")])
    )
    assert records(clean_df.select("doc_id")) == [(1,)]


def test_shared_template_yields_one_match_per_document_item_pair(spark):
    template = make_text(40, 1)
    docs = documents(spark, [f"{'intro ' * doc_id}{template}" for doc_id in range(100)])
    items = [(item_id, f"{template} question{item_id}") for item_id in range(400)]
    matches = PositionalIndex.build(docs).search(
        table(spark, BENCHMARK, items), window=10
    )
    expected = [
        (doc_id, str(item_id), doc_id, doc_id + 40)
        for doc_id in range(100)
        for item_id in range(400)
    ]
    assert records(
        matches.select("doc_id", "item_id", "start", "end"), "doc_id", "item_id"
    ) == sorted(expected)


def test_duplicate_items_scan_index_once(spark, limit, capsys):
    limit(QUERY_BLOCK_BYTES, 10_000)
    benchmark = table(spark, BENCHMARK, [(1, "the same question")] * 1_000)
    matches = PositionalIndex.build(documents(spark, ["ask the same question"])).search(
        benchmark, window=10
    )
    matches.explain()
    assert capsys.readouterr().out.count("FileScan") == 1
    assert records(matches.select("item_id", "start", "end")) == [("1", 1, 4)]


def test_sample_matches_reference_sql(spark):
    expected = run_sql(
        queries.load_reference_sql("benchmark_overlap"), sample("sf0.01")
    )
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_overlap(spark, sample("sf0.01")), expected)
