"""Tests for near-duplicate grouping, using exact all-pairs similarity as the reference."""

from random import Random

import pytest

from tests import made_up
from tests.llm.corpus import column, documents, make_text, table, words
from tests.support import assert_same_rows, records, run_sql, sample
from wickline.llm import queries
from wickline.llm.components import connected_components
from wickline.llm.minhash import SimilarityConfig
from wickline.llm.near_duplicates import (
    CHUNK_BYTES,
    drop_near_duplicates,
    find_duplicate_groups,
)
from wickline.llm.tables import DOCUMENTS
from wickline.runtime import BROADCAST_BYTES


def make_edge_case_corpus():
    """Build near duplicates around the threshold, a transitive chain, a shared passage, exact copies and tiny texts."""
    rng = Random(1)
    base_words = words(150, 1)
    chain_words = words(600, 2)

    def apply_random_edits(n_edits):
        positions = rng.sample(range(len(base_words)), n_edits)
        return [
            f"edit{rng.randrange(2)}" if pos in positions else word
            for pos, word in enumerate(base_words)
        ]

    texts = [apply_random_edits(rng.randint(1, 4)) for _ in range(120)]
    texts += [chain_words[start : start + 120] for start in range(0, 480, 8)]
    texts += [
        words(90, 3) + words(rng.randint(3, 25), 100 + seed) for seed in range(60)
    ]
    texts = [
        *map(" ".join, texts),
        *[make_text(30, 4)] * 300,
        "a b",
        "A\tB ",
        "a b c",
        "b a",
        "É",
        "é",
        "",
        " ",
        None,
    ]
    return list(enumerate(rng.sample(texts, len(texts)), -5))


@pytest.mark.parametrize(
    ("chunk_bytes", "broadcast_bytes"), [(8 << 20, 32 << 20), (200_000, -1)]
)
def test_groups_are_independent_of_chunking_and_broadcast(
    spark, tmp_path, limit, chunk_bytes, broadcast_bytes
):
    limit(CHUNK_BYTES, chunk_bytes)
    limit(BROADCAST_BYTES, broadcast_bytes)
    data_dir = made_up.write_source_rows(tmp_path, DOCUMENTS, make_edge_case_corpus())
    expected = run_sql(queries.load_reference_sql("near_duplicate_groups"), data_dir)
    assert 30 < sum(expected["kept"].to_pylist()) < 200
    assert_same_rows(queries.near_duplicate_groups(spark, data_dir), expected)


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{prefix}{n}" for n in range(4 + size))
        for prefix, size in [("a", 100), ("a", 85), ("b", 100), ("b", 84)]
    ]
    assert column(
        find_duplicate_groups(documents(spark, texts), SimilarityConfig(percent=85)),
        "component_id",
    ) == [0, 0, 2, 3]


def test_deduplicates_by_group_and_id(spark):
    text = make_text(99, 1)
    other_text = make_text(99, 2)
    rows = [
        (1, text),
        (1, text),
        (2, text + " more"),
        (3, other_text),
        (4, None),
        (5, None),
        (None, text),
    ]
    deduped_df = drop_near_duplicates(
        table(spark, DOCUMENTS, rows).selectExpr(
            "text", "doc_id", "false AS kept", "7 AS n"
        )
    )
    assert records(deduped_df, "doc_id") == [
        (*row[::-1], False, 7) for row in [rows[0], *rows[3:]]
    ]


def test_connected_components_on_long_path_and_star_graphs(spark):
    path = Random(1).sample(range(5000), 5000)
    edges = [
        *zip(path, path[1:]),
        *((6900, leaf) for leaf in range(6100, 6900)),
        (7000, 7000),
    ]
    expected = [(node, 0) for node in range(1, 5000)] + [
        (node, 6100) for node in range(6101, 6901)
    ]
    assert (
        records(
            connected_components(spark.createDataFrame(edges, "a long, b long")), "node"
        )
        == expected
    )


def test_sample_matches_reference_sql(spark):
    expected = run_sql(
        queries.load_reference_sql("near_duplicate_groups"), sample("sf0.01")
    )
    assert_same_rows(queries.near_duplicate_groups(spark, sample("sf0.01")), expected)
