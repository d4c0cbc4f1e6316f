"""Toxicity classification by compression distance: compare a text window's size under two zstandard dictionaries.

Abuse is typically a few words in otherwise ordinary text. In a long window, the few bytes they save are lost in
the noise between the two dictionaries, so each window is a single word or stem. For the same reason, the toxic
dictionary is trained on windows that are characteristic of toxic texts, and the ordinary dictionary on the most
similar non-toxic windows (hard negatives).

A word is flagged if any of its windows passes two thresholds: one on its compressed length under the toxic
dictionary, and one on how much longer it is under the ordinary dictionary. The thresholds, and the logistic curve
that maps a text's flags to a probability, are calibrated on held-out texts.
"""

from __future__ import annotations

from collections import Counter
from contextlib import suppress
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame

from wickline.llm.batches import (
    with_struct_fields,
    make_batch_udf,
    distinct_sorted,
    text_or_empty,
)
from wickline.llm.sampling import Sample, SampleSize, stratified_sample
from wickline.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedBatch,
    split_words,
    replace_unicode_punctuation,
    wrap_bytes,
)
from wickline.models import newton

SAMPLE = SampleSize(rows=3_000, text_bytes=12 << 20)
STEM_BYTES = (5, 7)

# Texts are also scored on their most-flagged passage of this many words, so length cannot dilute the signal.
PASSAGE_WORDS = 128

# Boundary markers make full-window matches compress better than partial ones. zstandard leaves very short inputs
# uncompressed, so every window also gets the same compressible padding.
_OPEN = b"\x01\x02\x03"
_CLOSE = b"\x04\x05\x06"
_CUT = b"\x0e\x0f\x10"
_FILLER = bytes(24)
_TRAINED_BYTES = 32 << 10
_DICTIONARY_BYTES = 120 << 10
_MAX_HARD_NEGATIVES = 4_000
_MIN_EVIDENCE = 8
_THRESHOLD_GRID = tuple(product((0, 1, 2, 3), (1, 2, 3, 4)))
_RESULT_FIELDS = {"toxicity": "double", "n_flagged": "bigint"}


class CompressionDictionaries(NamedTuple):
    """Trained dictionaries. `usual_length` is the median compressed length of the toxic dictionary's training windows."""

    toxic: bytes
    ordinary: bytes
    usual_length: int


class ToxicityModel(NamedTuple):
    """Flags windows that compress to at most `usual_length + max_excess` bytes with a gain of at least `min_gain`."""

    dictionaries: CompressionDictionaries | None
    max_excess: int = 0
    min_gain: int = 1
    curve: tuple[float, ...] = ()


def fit(
    docs: DataFrame, labels: DataFrame, sample: SampleSize = SAMPLE
) -> ToxicityModel:
    """Fit a model on a `sample` of the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    If nothing distinguishes the classes, for example when one is missing, the model scores every text 0.
    """
    valid_labels = labels.where("int(toxic) IN (0, 1)").selectExpr(
        "doc_id", "int(toxic) AS label"
    )
    return fit_sample(stratified_sample(docs, valid_labels, sample))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `toxicity`, a probability that depends only on the text, and `n_flagged`, the flagged word count."""
    return with_struct_fields(docs, _toxicity_column(model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of `docs` whose toxicity is below `threshold`."""
    return docs.where(_toxicity_column(model)["toxicity"] < threshold)


def fit_sample(sample: Sample) -> ToxicityModel:
    """Train dictionaries on the full sample and calibrate the model with 3-fold cross-validation."""
    is_toxic = sample.labels == 1
    windows = _Windows.of(sample.texts)
    # Release the memory Arrow retains from its hash tables, since the NumPy code below cannot reuse it.
    pa.default_memory_pool().release_unused()
    occurrences = windows.uses()
    final_dictionaries = _train_dictionaries(windows.spellings, occurrences, is_toxic)
    if final_dictionaries is None:
        return ToxicityModel(None)

    fold_ids = np.random.default_rng(0).permutation(len(is_toxic)) % 3
    grid_features = np.zeros((len(_THRESHOLD_GRID), len(is_toxic), 3))
    for held_out in (fold_ids == fold for fold in range(3)):
        if dictionaries := _train_dictionaries(
            windows.spellings, occurrences[:, ~held_out[occurrences[0]]], is_toxic
        ):
            excess, gain = _compute_excess_and_gain(
                dictionaries,
                windows.spellings,
                np.unique(occurrences[1, held_out[occurrences[0]]]),
            )
            for features, (max_excess, min_gain) in zip(grid_features, _THRESHOLD_GRID):
                features[held_out] = windows.signs(
                    (excess <= max_excess) & (gain >= min_gain)
                )[0][held_out]

    weights = sample.weights / sample.weights.mean()
    fits = []
    for features, thresholds in zip(grid_features, _THRESHOLD_GRID):
        result = newton.minimise(features, is_toxic, weights, c_value=10)
        fits.append((result.objective, thresholds, tuple(result.point)))
    _, thresholds, coefficients = min(fits)
    return ToxicityModel(final_dictionaries, *thresholds, coefficients)


class _Windows(NamedTuple):
    """The distinct windows in a batch of texts. `of_word[k]` holds the `k`-th window ID of each vocabulary entry."""

    words: TokenizedBatch
    spellings: pa.Array
    of_word: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Windows:
        words = split_words(replace_unicode_punctuation(texts), NOT_ALPHANUMERIC)
        lower_encoded = (
            pc.utf8_lower(words.vocabulary.view(pa.large_string()))
            .view(pa.large_binary())
            .dictionary_encode()
        )
        lower_vocab = lower_encoded.dictionary
        words = words._replace(
            vocabulary=lower_vocab, codes=lower_encoded.indices.to_numpy()[words.codes]
        )
        stems = [
            wrap_bytes(pc.binary_slice(lower_vocab, 0, size), _OPEN, _CUT)
            for size in STEM_BYTES
        ]
        encoded = pa.concat_arrays(
            [wrap_bytes(lower_vocab, _OPEN, _CLOSE), *stems]
        ).dictionary_encode()
        return cls(
            words,
            encoded.dictionary,
            encoded.indices.to_numpy().reshape(1 + len(stems), -1),
        )

    def uses(self) -> np.ndarray:
        """Return pairs of text ID (row 0) and window ID (row 1), one per distinct word in the text with that window.

        Repeating a word therefore adds no evidence, but another form of the same stem does. Near-duplicates of
        earlier texts are excluded; otherwise every rare word in a heavily duplicated text would look discriminative.
        """
        original_ids = self._originals()
        codes_by_text = np.split(self.words.codes, self.words.bounds[1:-1])
        # All stems of a short word map to the same window, so count it only once.
        is_distinct = np.diff(self.of_word, axis=0, prepend=-1) != 0
        distinct_codes = (
            distinct_sorted(np.sort(codes_by_text[text_id])) for text_id in original_ids
        )
        window_ids = [
            self.of_word[:, codes][is_distinct[:, codes]] for codes in distinct_codes
        ]
        text_ids = np.repeat(original_ids, np.fromiter(map(len, window_ids), int))
        return np.stack([text_ids, np.concatenate([text_ids[:0], *window_ids])])

    def _originals(self) -> np.ndarray:
        """Return the indices of texts in which at least a third of the word trigrams are first occurrences."""
        codes = self.words.codes
        lengths = self.words.lengths
        trigrams = (codes.astype(np.int64) << 21 ^ np.roll(codes, 1)) << 21 ^ np.roll(
            codes, 2
        )
        first_seen = np.sort(np.unique(trigrams, return_index=True)[1])
        return np.flatnonzero(
            3 * np.diff(first_seen.searchsorted(self.words.bounds)) >= lengths
        ).astype(np.int32)

    def signs(self, is_flagged: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's flagged-word features (log1p of total, peak passage count and density) and raw count."""
        positions = np.flatnonzero(
            is_flagged[self.of_word].any(axis=0)[self.words.codes]
        )
        text_ids = self.words.bounds.searchsorted(positions, "right") - 1
        passage_ends = np.minimum(
            positions + PASSAGE_WORDS, self.words.bounds[text_ids + 1]
        )
        counts = np.bincount(text_ids, minlength=len(self.words.lengths))
        peak_counts = np.zeros_like(counts)
        np.maximum.at(
            peak_counts,
            text_ids,
            positions.searchsorted(passage_ends) - np.arange(len(positions)),
        )
        density = (
            PASSAGE_WORDS * peak_counts / self.words.lengths.clip(1, PASSAGE_WORDS)
        )
        return np.log1p(np.column_stack([counts, peak_counts, density])), counts


def _train_dictionaries(
    window_vocab: pa.Array, occurrences: np.ndarray, is_toxic: np.ndarray
) -> CompressionDictionaries | None:
    in_toxic = is_toxic[occurrences[0]]
    if in_toxic.all() or not in_toxic.any():
        return None
    n_toxic, n_ordinary = (
        np.bincount(occurrences[1, mask], minlength=len(window_vocab))
        for mask in (in_toxic, ~in_toxic)
    )
    # Discriminative windows are far more frequent in toxic texts and have a significant log-likelihood ratio.
    base_rate = in_toxic.mean()
    toxic_rate = (n_toxic + 1e-9) / (n_toxic + n_ordinary + 2e-9)
    log_likelihood_ratio = n_toxic * np.log(
        toxic_rate / base_rate
    ) + n_ordinary * np.log((1 - toxic_rate) / (1 - base_rate))
    is_discriminative = (n_toxic / base_rate > 12 * n_ordinary / (1 - base_rate)) & (
        log_likelihood_ratio > _MIN_EVIDENCE
    )
    if not is_discriminative.any():
        return None
    toxic_dictionary = _train_dictionary(
        window_vocab, occurrences[:, in_toxic & is_discriminative[occurrences[1]]]
    )

    negative_ids = np.flatnonzero((n_ordinary > 1) & ~is_discriminative)
    bytes_saved = pc.binary_length(window_vocab).to_numpy()[
        negative_ids
    ] - _compressed_lengths(toxic_dictionary, window_vocab.take(negative_ids))
    is_hard_negative = np.isin(
        occurrences[1],
        negative_ids[np.argsort(-bytes_saved, kind="stable")[:_MAX_HARD_NEGATIVES]],
    )
    median_length = np.median(
        _compressed_lengths(toxic_dictionary, window_vocab.filter(is_discriminative))
    )
    return CompressionDictionaries(
        toxic_dictionary,
        _train_dictionary(window_vocab, occurrences[:, ~in_toxic & is_hard_negative]),
        int(median_length),
    )


def _train_dictionary(window_vocab: pa.Array, occurrences: np.ndarray) -> bytes:
    """Train a zstandard dictionary on the given windows of each text.

    The trainer fails on too few samples and can split segments mid-window, so windows missing from its output are
    appended up to the size limit.
    """
    windows = window_vocab.take(occurrences[1]).to_numpy(zero_copy_only=False)
    samples = [
        b"".join(part)
        for part in np.split(windows, np.flatnonzero(np.diff(occurrences[0])) + 1)
    ]
    dictionary = _OPEN * 3
    with suppress(zstandard.ZstdError):
        dictionary = zstandard.train_dictionary(
            _TRAINED_BYTES, samples, k=256, d=8, f=20, split_point=1.0
        ).as_bytes()
    missing = (
        window
        for window, _ in Counter(windows).most_common()
        if window not in dictionary
    )
    return b"".join([dictionary, *missing])[:_DICTIONARY_BYTES]


def _compressed_lengths(dictionary: bytes, windows: pa.Array) -> np.ndarray:
    """Return the compressed length of each window.

    The dictionary is loaded as raw content because its entropy tables would favour letters rather than words.
    """
    if not len(windows):
        return np.empty(0, int)
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_BTLAZY2,
        window_log=17,
        hash_log=16,
        chain_log=18,
        search_log=6,
        min_match=6,
    )
    raw_dictionary = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    raw_dictionary.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=raw_dictionary, compression_params=params
    ).compress
    padded = wrap_bytes(windows, b"", _FILLER).to_numpy(zero_copy_only=False)
    return np.fromiter(map(len, map(compress, padded)), int, len(padded))


def _compute_excess_and_gain(
    dictionaries: CompressionDictionaries,
    window_vocab: pa.Array,
    window_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's compressed bytes above `usual_length` and bytes saved over the ordinary dictionary.

    The gain stays 0 for windows that are not in `window_ids` or whose excess is above every threshold.
    """
    excess, gain = np.zeros((2, len(window_vocab)), int)
    excess[window_ids] = (
        _compressed_lengths(dictionaries.toxic, window_vocab.take(window_ids))
        - dictionaries.usual_length
    )
    candidates = window_ids[excess[window_ids] <= max(_THRESHOLD_GRID)[0]]
    gain[candidates] = (
        _compressed_lengths(dictionaries.ordinary, window_vocab.take(candidates))
        - dictionaries.usual_length
        - excess[candidates]
    )
    return excess, gain


def judge_texts(model: ToxicityModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's toxicity probability and flagged word count."""
    if model.dictionaries is None:
        return np.zeros(len(texts)), np.zeros(len(texts), int)
    windows = _Windows.of(texts)
    excess, gain = _compute_excess_and_gain(
        model.dictionaries, windows.spellings, np.arange(len(windows.spellings))
    )
    features, counts = windows.signs(
        (excess <= model.max_excess) & (gain >= model.min_gain)
    )
    return newton.sigmoid(newton.add_intercept(features) @ model.curve), counts


def _toxicity_column(model: ToxicityModel) -> Column:
    # Each distinct window is compressed once per batch slice, so larger slices are more efficient.
    return make_batch_udf(partial(judge_texts, model), _RESULT_FIELDS, budget=6 << 20)(
        text_or_empty()
    )
