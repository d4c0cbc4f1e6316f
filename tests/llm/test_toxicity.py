"""Tests for compression-based toxicity scoring. All insults are invented words."""

from random import Random

import pytest

from tests.llm.corpus import (
    column,
    documents,
    make_text,
    read_sample_table,
    table,
    words,
)
from tests.support import to_sorted_pandas, sample
from wickline.llm import queries, toxicity
from wickline.llm.sampling import SampleSize, stratified_sample
from wickline.llm.tables import LABELS

INSULTS = ("grobnik", "snarfle", "wuzzock", "plonth")


def insulting(seed):
    tokens = words(100, seed) + Random(seed).choices(INSULTS, k=3)
    return " ".join(Random(seed).sample(tokens, len(tokens)))


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [
        make_text(100, seed) if seed % 5 else insulting(seed) for seed in range(300)
    ]
    return documents(spark, texts), table(
        spark, LABELS, [(seed, None, int(seed % 5 == 0)) for seed in range(300)]
    )


def test_detects_insults_regardless_of_case_or_position(spark, labelled):
    model = toxicity.fit(*labelled)
    long_text = make_text(200_000, 1)
    toxic_texts = [
        insulting(999),
        f"{make_text(30, 2)} “GROBNIK”, Snarfle!",
        f"{long_text} {insulting(998)} {insulting(997)}",
    ]
    docs_df = documents(
        spark,
        [*toxic_texts, make_text(100, 999), long_text, "unheard words only", "", None],
    )
    scores = column(toxicity.score(docs_df, model), "toxicity")
    assert all(0.5 < score <= 1 for score in scores[:3]) and all(
        0 <= score < 0.1 for score in scores[3:]
    )
    assert to_sorted_pandas(
        toxicity.drop_toxic(docs_df, model), "doc_id"
    ).doc_id.tolist() == [3, 4, 5, 6, 7]


def test_learns_stem_from_few_texts_with_inflected_forms(spark):
    forms = [f"krazzle{suffix}" for suffix in "abcdefghijkl"]
    inflected_texts = [
        f"{make_text(100, 500 + i)} {' '.join(forms[i::3])}" for i in range(3)
    ]
    texts = [
        *inflected_texts,
        *map(insulting, range(30)),
        *(make_text(100, seed) for seed in range(30, 200)),
    ]
    labels_df = table(
        spark, LABELS, [(i, None, int(i < 33)) for i in range(len(texts))]
    )
    unseen_df = documents(
        spark,
        [f"{make_text(100, 999)} krazzlex krazzley krazzlez", make_text(100, 999)],
    )
    assert column(
        toxicity.score(unseen_df, toxicity.fit(documents(spark, texts), labels_df)),
        "n_flagged",
    ) == [3, 0]


@pytest.mark.parametrize("kept", ["toxic = 0", "toxic = 1", "false"])
def test_scores_are_zero_unless_trained_on_both_classes(labelled, kept):
    docs_df, labels_df = labelled
    assert set(
        column(
            toxicity.score(docs_df, toxicity.fit(docs_df, labels_df.where(kept))),
            "toxicity",
        )
    ) == {0}


def test_stratified_sample_is_bounded_weighted_and_partition_independent(labelled):
    docs_df = labelled[0]
    labels_df = labelled[1].withColumnRenamed("toxic", "label")
    row_limited, byte_limited = (
        stratified_sample(docs_df, labels_df, size)
        for size in (SampleSize(20, 1 << 20), SampleSize(99, 9000))
    )
    assert sorted(row_limited.weights) == [6] * 10 + [24] * 10
    assert 7000 < sum(map(len, byte_limited.texts.to_pylist())) <= 9000
    assert (
        stratified_sample(
            docs_df.repartition(5), labels_df.repartition(2), SampleSize(20, 1 << 20)
        ).texts
        == row_limited.texts
    )


def test_held_out_accuracy_on_sample_data(spark):
    result = (
        to_sorted_pandas(queries.toxicity_scores(spark, sample("sf0.1")))
        .merge(read_sample_table(LABELS, "sf0.1"))
        .query("held_out")
    )
    assert result.predicted[result.toxic == 1].mean() > 0.85
    assert result.predicted[result.toxic == 0].mean() < 0.01
