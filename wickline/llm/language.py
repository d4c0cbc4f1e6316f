"""Language identification by kernel ridge regression on a blended-spectrum string kernel.

The kernel counts the distinct byte n-grams, of all lengths up to `MAX_NGRAM_LENGTH`, that two texts share,
normalized so that self-similarity is 1. A few hundred landmarks span its Nystrom approximation, on which a
one-vs-rest ridge regression is fitted for each language.

A decision value is a weighted sum of kernels with the landmarks. The landmarks' presence matrix is multiplied by
those weights in advance, so scoring only multiplies a batch's presence matrix by one narrow weight matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wickline.llm.batches import (
    with_struct_fields,
    make_batch_udf,
    distinct_sorted,
    batch_slices,
    slices_by_size,
    text_or_empty,
)
from wickline.llm.sampling import SampleSize, stratified_sample
from wickline.llm.words import concat_bytes, index_in

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
SAMPLE = SampleSize(rows=2_400, text_bytes=12 << 20)

# Non-letter ASCII characters are normalized to a space. 0xFF never occurs in UTF-8, so it marks the end of a text.
_END_BYTE = 0xFF
_BYTE_NORMALIZATION_TABLE = np.array(
    [code if code > 127 or chr(code).isalpha() else 32 for code in range(256)], np.int64
)
_SHORT_CHARS = 60
_SLICE_BYTES = 1 << 18
_MAX_BATCH_CELLS = 1 << 21


class LanguageModel(NamedTuple):
    """A linear language classifier. `weights[g, l]` is the weight of n-gram `grams[g]` for language `languages[l]`."""

    languages: list[str]
    grams: np.ndarray
    weights: np.ndarray


def fit(
    labelled_docs: DataFrame,
    n_landmarks: int = 256,
    l2_penalty: float = 0.01,
    sample: SampleSize = SAMPLE,
    landmark_bytes: int = 1 << 20,
) -> LanguageModel:
    """Fit a model on a language-balanced `sample` of the documents whose `lang` is not null.

    The landmarks are full sampled texts, chosen to fit within `landmark_bytes` in total, which bounds the model
    size. Texts compared with the landmarks are not truncated either, in training or in scoring.
    """
    sampled = stratified_sample(
        labelled_docs,
        labelled_docs.selectExpr("doc_id", "string(lang) AS label"),
        sample,
    )
    valid_indices = np.flatnonzero(_has_letter(sampled.texts))
    if not len(valid_indices):
        return LanguageModel([], np.empty(0, np.int64), np.empty((0, 0), np.float32))
    full_texts = sampled.texts.take(valid_indices)
    labels = sampled.labels[valid_indices]

    landmarks = _select_landmarks(
        full_texts, labels, max(n_landmarks, 2 * len(sampled.names)), landmark_bytes
    )
    landmark_ids, ngrams = map(np.concatenate, zip(*extract_ngrams(landmarks)))
    vocabulary, ngram_ids = np.unique(ngrams, return_inverse=True)
    presence = np.zeros((len(vocabulary), len(landmarks)), np.uint8)
    presence[ngram_ids, landmark_ids] = 1
    scale = presence.sum(axis=0) ** -0.5

    # Augment the training set with a short excerpt of each text, so that the model also handles short inputs.
    examples = pa.concat_arrays(
        [
            full_texts,
            pc.utf8_slice_codeunits(full_texts, _SHORT_CHARS, 2 * _SHORT_CHARS),
        ]
    )
    kernels = _presence_product(examples, vocabulary, presence) * scale
    eigenvalues, eigenvectors = np.linalg.eigh(
        _presence_product(landmarks, vocabulary, presence) * scale
    )
    whitening = eigenvectors[:, eigenvalues > 1e-5] / np.sqrt(
        eigenvalues[eigenvalues > 1e-5]
    )
    features = kernels @ whitening
    targets = np.eye(len(sampled.names))[np.tile(labels, 2)]
    coefficients = np.linalg.solve(
        features.T @ features + l2_penalty * np.eye(features.shape[1]),
        features.T @ targets,
    )
    landmark_weights = (scale[:, None] * (whitening @ coefficients)).astype(np.float32)
    return LanguageModel(sampled.names, vocabulary, presence @ landmark_weights)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language `lang_pred` and its `score` from 0 to 1. Both depend only on the row's text.

    Ties are broken alphabetically. Texts without letters get `und` with score 0, as do all texts if the model had
    no training data.
    """
    predict_udf = make_batch_udf(
        partial(_predict, model), {"lang_pred": "string", "score": "double"}
    )
    return with_struct_fields(docs, predict_udf(text_or_empty()))


def extract_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the distinct (text index, n-gram) pairs as two arrays, sorted by text index.

    Only the longest n-grams need sorting; the shorter ones are their prefixes, so they are already in order.
    """
    data, offsets = concat_bytes(
        pc.utf8_lower(texts), bytes([_END_BYTE] * MAX_NGRAM_LENGTH)
    )
    data = np.append(_BYTE_NORMALIZATION_TABLE[data], [_END_BYTE] * MAX_NGRAM_LENGTH)
    keys = np.repeat(np.arange(len(texts)), np.diff(offsets))
    for offset in range(MAX_NGRAM_LENGTH):
        keys = keys << 8 | data[offset : offset - MAX_NGRAM_LENGTH]
    keys = np.sort(keys[data[:-MAX_NGRAM_LENGTH] != _END_BYTE])
    for length in range(MAX_NGRAM_LENGTH, 0, -1):
        keys = distinct_sorted(keys)
        valid_keys = keys[keys & 0xFF != _END_BYTE]
        length_bit = 1 << 8 * length
        yield valid_keys >> 8 * length, valid_keys & (length_bit - 1) | length_bit
        keys = keys >> 8


def _select_landmarks(
    texts: pa.Array, labels: np.ndarray, max_count: int, byte_budget: int
) -> pa.Array:
    """Select up to `max_count` texts, splitting `byte_budget` equally between languages.

    If none of a language's texts fits its share, its shortest text is used.
    """
    sizes, languages, ranked = pc.binary_length(texts).to_numpy(), np.unique(labels), []
    for label in languages:
        candidates = np.flatnonzero(labels == label)
        remaining_bytes = byte_budget // len(languages)
        selected = []
        for index in candidates:
            if sizes[index] <= remaining_bytes:
                selected.append(index)
                remaining_bytes -= int(sizes[index])
        ranked += enumerate(selected or [candidates[sizes[candidates].argmin()]])
    # Select round-robin across languages to balance their landmark counts.
    return texts.take([index for _, index in sorted(ranked)[:max_count]])


def _presence_product(
    texts: pa.Array, vocabulary: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    """Multiply the texts' sparse, L2-normalized presence vectors by a `matrix` with one row per `vocabulary` n-gram."""
    product = np.zeros((len(texts), matrix.shape[1]))
    ngram_counts = np.zeros(len(texts))
    for batch in batch_slices(texts, _SLICE_BYTES):
        for text_ids, ngrams in extract_ngrams(texts[batch]):
            ngram_counts[batch] += np.bincount(
                text_ids, minlength=batch.stop - batch.start
            )
            vocab_start, vocab_end = vocabulary.searchsorted(
                [ngrams.min(initial=1 << 62), ngrams.max(initial=0) + 1]
            )
            ngram_ids = index_in(
                pa.array(ngrams), pa.array(vocabulary[vocab_start:vocab_end])
            )
            text_ids = text_ids[ngram_ids >= 0] + batch.start
            ngram_ids = ngram_ids[ngram_ids >= 0] + vocab_start
            starts = np.flatnonzero(np.diff(text_ids, prepend=-1, append=-1))
            for group in slices_by_size(
                np.diff(starts), _MAX_BATCH_CELLS // matrix.shape[1]
            ):
                matrix_rows = matrix.take(
                    ngram_ids[starts[group.start] : starts[group.stop]], axis=0
                )
                sums = np.add.reduceat(
                    matrix_rows, starts[group] - starts[group.start], dtype=np.float32
                )
                product[text_ids[starts[group]]] += sums
    return product / np.sqrt(np.maximum(ngram_counts, 1))[:, None]


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _predict(model: LanguageModel, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    if not model.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    decision_values = _presence_product(texts, model.grams, model.weights)
    has_letter = _has_letter(texts)
    predictions = np.array(model.languages)[decision_values.argmax(axis=1)]
    scores = decision_values.clip(1e-9)
    return np.where(
        has_letter, predictions, UNDETERMINED
    ).tolist(), has_letter * scores.max(axis=1) / scores.sum(axis=1)
