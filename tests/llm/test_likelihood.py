"""Tests for the GRU language model."""

import numpy as np
import pytest

from tests.llm.corpus import column, documents, make_text
from tests.support import assert_same_rows, to_sorted_pandas, run_sql, sample
from wickline.llm import likelihood, queries
from wickline.llm.adam import Adam
from wickline.llm.gru import END, Network, Shape

SMALL_SHAPE = Shape(
    hidden=3, word_classes=2, class_size=2, spelling_classes=2, window=4
)


@pytest.fixture
def network():
    return Network(
        SMALL_SHAPE,
        np.random.default_rng(0).normal(size=sum(map(np.prod, SMALL_SHAPE.matrices))),
    )


def reference_log_probability(network, tokens):
    """Compute the log probability of a single sequence, one token at a time."""
    state, total = np.zeros(3), 0
    for prev, token in zip([END, *tokens], [*tokens, END]):
        x_proj = network.embedding[:, prev].reshape(3, 3)
        h_proj = (network.recurrence @ state).reshape(3, 3)
        update, reset = 1 / (1 + np.exp(-2 * (x_proj + h_proj)[:2]))
        state = (1 - update) * state + update * np.tanh(x_proj[2] + reset * h_proj[2])
        class_scores, word_scores = (
            np.exp(matrix @ [*state, 1])
            for matrix in (network.to_class, network.to_word)
        )
        in_class_prob = (
            word_scores[token] / word_scores.reshape(2, 2)[token // 2].sum()
            if token < 4
            else 1
        )
        total += np.log(
            class_scores[SMALL_SHAPE.class_of[token]]
            / class_scores.sum()
            * in_class_prob
        )
    return total


def test_batched_windowed_scores_match_per_sequence_reference(network):
    rng = np.random.default_rng(1)
    texts = [
        rng.integers(1, 6, size).tolist() for size in [0, 700, *rng.integers(0, 6, 900)]
    ]
    stream = np.array([token for text in texts for token in [*text, END]])
    np.testing.assert_allclose(
        network.log_likelihoods(stream),
        [reference_log_probability(network, text) for text in texts],
    )


def test_gradient_matches_finite_differences(network):
    stream = np.array([1, 4, 2, 5, END, 3, 3, END])
    gradient, _ = network.gradient(
        np.roll(stream, 1)[:, None], stream[:, None], np.zeros((3, 1))
    )
    losses = [
        [
            -Network(SMALL_SHAPE, network.weights + sign * delta)
            .log_likelihoods(stream)
            .sum()
            for sign in (1, -1)
        ]
        for delta in 1e-6 * np.eye(len(gradient))
    ]
    np.testing.assert_allclose(
        gradient, np.subtract(*np.transpose(losses)) / 2e-6, atol=1e-6
    )


def test_training_learns_dependency_two_tokens_back():
    first_ids = np.random.default_rng(2).integers(1, 3, 20_000)
    stream = np.column_stack(
        [
            first_ids,
            np.full_like(first_ids, 5),
            first_ids + 2,
            np.full_like(first_ids, END),
        ]
    ).ravel()
    network = Network.untrained(
        SMALL_SHAPE._replace(hidden=8, window=8), np.bincount(stream)
    )
    network.learn(stream, Adam(network.weights), rate=0.03)
    assert network.log_likelihoods(stream).mean() == pytest.approx(
        np.log(0.5), abs=0.05
    )


def test_joined_and_broadcast_counts_give_same_scores(spark, limit):
    docs = documents(
        spark, [*(make_text(40, seed) for seed in range(30)), "", None, "never seen"]
    )

    def fit_and_score():
        return likelihood.score(
            docs, likelihood.fit(docs.where("doc_id < 25"), SMALL_SHAPE, rates=[0.01])
        ).toArrow()

    baseline = fit_and_score()
    limit(likelihood.COMMON_WORDS, 0)
    assert_same_rows(fit_and_score(), baseline)
    assert to_sorted_pandas(baseline, "doc_id")[["n_tokens", "n_known"]].tail(
        3
    ).to_numpy().tolist() == [[1, 1], [1, 1], [3, 1]]


def test_skew_on_rare_and_unknown_words_does_not_change_scores(spark, limit):
    limit(likelihood.COMMON_WORDS, 0)
    model = likelihood.fit(
        documents(spark, ["a a b b c c d d seldom"]), SMALL_SHAPE, rates=[0.01]
    )
    single, repeated = (
        to_sorted_pandas(
            likelihood.score(documents(spark, ["a seldom never"] * n), model)
        )
        for n in (1, 3_000)
    )
    assert repeated.n_known.tolist() == [3] * 3_000
    np.testing.assert_allclose(repeated.unigram_score, single.unigram_score[0])
    np.testing.assert_allclose(repeated.score, single.score[0], rtol=1e-6)


def test_next_token_probabilities_sum_to_one(spark):
    model = likelihood.fit(
        documents(spark, ["a a a b b c c dda ddb ddb e"]), SMALL_SHAPE, rates=[0]
    )
    empty_score, *word_scores = column(
        likelihood.score(
            documents(spark, ["", *"a b c dda ddb e dd? ?".split()]), model
        ),
        "score",
    )
    assert 10**empty_score + sum(
        10 ** (score - empty_score) for score in word_scores
    ) == pytest.approx(1, abs=1e-5)


def test_sample_matches_reference_sql_and_context_improves_held_out_scores(spark):
    result = queries.likelihood_scores(spark, sample("sf0.01")).toArrow()
    assert_same_rows(
        result.drop_columns("score"),
        run_sql(queries.load_reference_sql("unigram_scores"), sample("sf0.01")),
    )
    assert (
        to_sorted_pandas(result).query("held_out").eval("score > base_score").mean()
        > 0.95
    )
