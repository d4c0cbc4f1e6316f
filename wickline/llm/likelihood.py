"""Document scoring with a GRU language model trained on the corpus.

Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. The network predicts each
token's class and, for frequent-word classes, the word itself. All other words are assigned to classes by their
first two bytes, which distinguish scripts and languages. Within these classes, word probabilities come from
corpus counts with add-one smoothing, with one extra count reserved for out-of-vocabulary words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate
from math import log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    desc,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    substring,
    xxhash64,
)

from wickline import runtime
from wickline.functions.columns import summarise
from wickline.llm.adam import Adam
from wickline.llm.batches import (
    with_struct_fields,
    make_batch_udf,
    batch_slices,
    text_or_empty,
)
from wickline.llm.gru import END, Network, Shape
from wickline.llm.hot_keys import join_salted
from wickline.llm.words import WHITE_SPACE, TokenizedBatch, index_in, split_words

# Number of most frequent words whose counts are sent to each task. Rarer words are joined to the full counts table.
COMMON_WORDS = runtime.Limit("spark.wickline.llm.commonWords", 1 << 18)
LEARNING_RATES = (0.02, 0.01, 0.004)

# The end token is counted as the empty string, which cannot collide with a real word.
_END_TOKEN = b""
_PREFIX_BYTES = 2
_ROWS_PER_PROBE = 64
_SLICE_BYTES = 4 << 20
_STREAM_BYTES = 32 << 20
_SCORE_FIELDS = {
    "n_tokens": "bigint",
    "n_common": "bigint",
    "common_logs": "double",
    "within_classes": "double",
    "rare": "array<struct<word: binary, repeats: bigint>>",
    "by_network": "double",
}


class SymbolVocabulary(NamedTuple):
    """Maps words to network symbol IDs: one per `frequent` word, then a fallback, then one per entry in `prefixes`."""

    shape: Shape
    frequent: pa.Array
    prefixes: pa.Array

    def of(self, words: pa.Array) -> np.ndarray:
        word_idx = index_in(words, self.frequent)
        prefix_idx = index_in(_prefixes(words), self.prefixes)
        return np.where(
            word_idx >= 0, word_idx, self.shape.n_words + 1 + prefix_idx
        ).astype(np.uint16)

    def stream(self, tokens: TokenizedBatch) -> np.ndarray:
        return np.insert(
            self.of(tokens.vocabulary)[tokens.codes], tokens.bounds[1:], END
        )


class RecurrentModel(NamedTuple):
    """A trained model. `counts` holds each training token's `word` and count `n`; `common` holds the most frequent.

    `masses` holds, for each symbol, the sum of (count + 1) over the words mapped to it.
    """

    counts: DataFrame
    common: pa.Table
    n_tokens: int
    n_distinct: int
    symbols: SymbolVocabulary
    masses: np.ndarray
    weights: np.ndarray


def fit(
    docs: DataFrame, shape: Shape = Shape(), rates: Sequence[float] = LEARNING_RATES
) -> RecurrentModel:
    """Count all tokens in `docs` and train the network for one epoch.

    Documents are hashed into one shard per learning rate. Each task trains on its partition of a shard, starting
    from the same weights, and the resulting weights are averaged before the next shard.
    """
    docs = docs.select(
        pmod(xxhash64("doc_id"), lit(len(rates))).alias("share"),
        text_or_empty().alias("text"),
    )
    partial_counts = docs.select("text").mapInArrow(
        _count_tokens, "word binary, n bigint"
    )
    counts = runtime.checkpoint(summarise(partial_counts, ["word"], n="sum(n)"))
    common = _most_common(
        counts, max(COMMON_WORDS.get(docs.sparkSession), shape.n_words)
    )
    by_prefix = counts.withColumn("prefix", substring("word", 1, _PREFIX_BYTES))
    by_prefix = (
        summarise(by_prefix, ["prefix"], n="sum(n)", n_distinct="count(*)")
        .toArrow()
        .sort_by("prefix")
    )
    symbols, masses = _build_symbol_vocabulary(
        shape, common[: shape.n_words], by_prefix
    )

    weights = Network.untrained(shape, masses).weights
    for shard, rate in enumerate(rates):
        texts = docs.where(f"share = {shard}").select("text")
        task_weights = texts.mapInArrow(
            partial(_train_partition, symbols, weights, rate),
            "place int, weight float, n bigint",
        )
        mean_weights = (
            summarise(
                task_weights, ["place"], weight="sum(double(weight) * n) / sum(n)"
            )
            .toArrow()
            .sort_by("place")
        )
        if len(mean_weights):
            weights = mean_weights["weight"].to_numpy().astype(np.float32)
    n_tokens, n_distinct = (
        int(by_prefix[name].to_numpy().sum()) for name in ("n", "n_distinct")
    )
    return RecurrentModel(
        counts, common, n_tokens, n_distinct, symbols, masses, weights
    )


def score(docs: DataFrame, model: RecurrentModel) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, `n_known` (tokens seen in training) and two log10 probabilities.

    `score` comes from the full model. `unigram_score` ignores context and uses add-one smoothing. An empty text
    consists of only the end token. A model trained on an empty corpus treats every token as out of vocabulary.
    """
    model_args = (model.symbols, model.weights, model.masses, model.common)
    score_udf = make_batch_udf(
        partial(_score_texts, *model_args), _SCORE_FIELDS, _STREAM_BYTES
    )
    scored = with_struct_fields(
        docs.select("doc_id", text_or_empty().alias("text")), score_udf("text")
    ).drop("text")
    scored = runtime.checkpoint(scored.withColumn("row", monotonically_increasing_id()))

    # A word that was rare in training may be a hot key at scoring time. A sample is enough to find the keys to salt.
    sampled_words = scored.sample(1 / _ROWS_PER_PROBE, seed=0).selectExpr(
        "explode(rare.word) AS word"
    )
    key_sizes = runtime.checkpoint(
        summarise(sampled_words, ["word"], n=f"count(*) * {_ROWS_PER_PROBE}")
    )
    rare_words = join_salted(
        scored.selectExpr("row", "inline(rare)"),
        model.counts,
        "word",
        "row",
        sizes=key_sizes,
    )
    rare_stats = summarise(
        rare_words,
        ["row"],
        n_rare="sum(repeats)",
        rare_logs="sum(repeats * log10(n + 1))",
    )
    log_total = log10(model.n_tokens + model.n_distinct + 1)
    return (
        scored.drop("rare")
        .join(rare_stats, "row", "left")
        .selectExpr(
            "doc_id",
            "n_tokens",
            "n_common + nvl(n_rare, 0) AS n_known",
            f"common_logs + nvl(rare_logs, 0) - n_tokens * {log_total!r}D AS unigram_score",
            "by_network + within_classes + nvl(rare_logs, 0) AS score",
        )
    )


def _most_common(counts: DataFrame, limit: int) -> pa.Table:
    """Return the end token, then the most frequent words. A log2 histogram prunes most other words before the sort."""
    bucketed = counts.withColumn("octave", expr("length(bin(n))"))
    histogram = sorted(bucketed.groupBy("octave").count().collect(), reverse=True)
    running_totals = accumulate(n_words for _, n_words in histogram)
    min_bucket = next(
        (
            bucket
            for (bucket, _), total in zip(histogram, running_totals)
            if total >= limit
        ),
        0,
    )
    candidates = bucketed.where(f"octave >= {min_bucket} OR length(word) = 0").drop(
        "octave"
    )
    return (
        candidates.orderBy(length("word") > 0, desc("n"), "word")
        .limit(limit)
        .toArrow()
        .combine_chunks()
    )


def _prefixes(words: pa.Array) -> pa.Array:
    return pc.binary_slice(words, 0, _PREFIX_BYTES)


def _build_symbol_vocabulary(
    shape: Shape, frequent: pa.Table, by_prefix: pa.Table
) -> tuple[SymbolVocabulary, np.ndarray]:
    """Build the vocabulary and masses, with a class for each of the top prefixes by mass, excluding `frequent` words."""
    words = frequent["word"].combine_chunks()
    prefixes = by_prefix["prefix"].combine_chunks()
    word_masses = frequent["n"].to_numpy() + 1
    prefix_masses = by_prefix["n"].to_numpy() + by_prefix["n_distinct"].to_numpy()
    np.subtract.at(prefix_masses, index_in(_prefixes(words), prefixes), word_masses)
    top_indices = np.argsort(-prefix_masses, kind="stable")[
        : shape.spelling_classes - 1
    ]

    masses = np.repeat([1.0, 0.0, 1.0], [1, shape.n_words - 1, shape.spelling_classes])
    masses[: len(words)] = word_masses
    masses[shape.n_words] += prefix_masses.sum() - prefix_masses[top_indices].sum()
    masses[shape.n_words + 1 :][: len(top_indices)] += prefix_masses[top_indices]
    return SymbolVocabulary(shape, words, prefixes.take(top_indices)), masses


def _tokenize(texts: pa.Array) -> Iterator[TokenizedBatch]:
    return (
        split_words(texts[part], WHITE_SPACE)
        for part in batch_slices(texts, _SLICE_BYTES)
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tokens in _tokenize(batch["text"]):
            yield pa.record_batch(
                {
                    "word": tokens.vocabulary.cast(pa.binary()),
                    "n": np.bincount(tokens.codes),
                }
            )
            yield pa.record_batch({"word": [_END_TOKEN], "n": [len(tokens.lengths)]})


def _train_partition(
    symbols: SymbolVocabulary,
    weights: np.ndarray,
    rate: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    network = Network(symbols.shape, weights.copy())
    n_tokens = 0
    optimiser = Adam(network.weights)
    for batch in batches:
        for part in batch_slices(batch["text"], _STREAM_BYTES):
            stream = np.concatenate(
                [*map(symbols.stream, _tokenize(batch["text"][part]))]
            )
            network.learn(stream, optimiser, rate)
            n_tokens += len(stream)
    if n_tokens:
        indices = np.arange(len(weights), dtype=np.int32)
        yield pa.record_batch(
            {
                "place": indices,
                "weight": network.weights,
                "n": np.full(len(weights), n_tokens),
            }
        )


def _score_texts(
    symbols: SymbolVocabulary,
    weights: np.ndarray,
    masses: np.ndarray,
    common: pa.Table,
    texts: pa.Array,
) -> list:
    """Compute the `_SCORE_FIELDS` columns. The network processes all slices together to keep its batches full."""
    streams, count_stats = [], []
    for tokens in _tokenize(texts):
        streams.append(symbols.stream(tokens))
        count_stats.append(_compute_count_stats(symbols, masses, common, tokens))
    network_log_probs = Network(symbols.shape, weights).log_likelihoods(
        np.concatenate(streams)
    ) / np.log(10)
    return [
        *(pa.concat_arrays([*map(pa.array, parts)]) for parts in zip(*count_stats)),
        network_log_probs,
    ]


def _compute_count_stats(
    symbols: SymbolVocabulary,
    masses: np.ndarray,
    common: pa.Table,
    tokens: TokenizedBatch,
) -> tuple:
    """Compute each text's count-based fields, including log10(count + 1) sums for common words and a rare-word list."""
    common_idx = index_in(tokens.vocabulary, common["word"].combine_chunks())
    symbol_ids = symbols.of(tokens.vocabulary)
    log_counts = np.log10(np.append(common["n"].to_numpy(), 0) + 1)
    within_class_logs = np.where(
        symbol_ids < symbols.shape.n_words,
        0,
        log_counts[common_idx] - np.log10(masses[symbol_ids]),
    )
    text_idx = tokens.text_numbers
    n_texts = len(tokens.lengths)

    is_rare = (common_idx < 0)[tokens.codes]
    text_word_keys, rare_counts = np.unique(
        text_idx[is_rare] << 32 | tokens.codes[is_rare], return_counts=True
    )
    rare_words = tokens.vocabulary.take(text_word_keys.astype(np.int32)).cast(
        pa.binary()
    )
    entries = pa.StructArray.from_arrays([rare_words, rare_counts], ["word", "repeats"])
    return (
        tokens.lengths + 1,
        tokens.lengths
        - np.bincount(text_idx[is_rare], minlength=n_texts)
        + (len(common) > 0),
        np.bincount(text_idx, log_counts[common_idx][tokens.codes], n_texts)
        + log_counts[END],
        np.bincount(text_idx, within_class_logs[tokens.codes], n_texts).astype(float),
        pa.ListArray.from_arrays(
            (text_word_keys >> 32)
            .searchsorted(np.arange(n_texts + 1))
            .astype(np.int32),
            entries,
        ),
    )
