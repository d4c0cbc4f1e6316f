"""Executor-side near-duplicate detection: compute MinHash sketches and find similar texts within a chunk."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from wickline.llm.batches import distinct_sorted, batch_slices
from wickline.llm.words import WHITE_SPACE, split_words

# An odd 64-bit multiplier with well-distributed bits: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_BATCH_CELLS = 1 << 18


class SimilarityConfig(NamedTuple):
    """Texts are near duplicates if the Jaccard similarity of their word shingle sets is at least `percent`.

    `miss_rate` bounds the false negative rate of the signature filter for a pair at exactly that similarity.
    """

    percent: int = 80
    shingle_words: int = 5
    coordinates: int = 96
    miss_rate: float = 1e-8

    @property
    def min_collisions(self) -> int:
        """The match threshold: the minimum number of coordinates on which two signatures must agree."""
        n, p = self.coordinates, self.percent / 100
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(
            1,
            sum(
                miss_probability <= self.miss_rate
                for miss_probability in accumulate(binomial_pmf)
            ),
        )


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes. A short, non-empty text yields one padded shingle."""
    tokens = split_words(texts, WHITE_SPACE)
    vocabulary = tokens.vocabulary.to_numpy(zero_copy_only=False)
    # Zero-pad each text so that one with fewer than `shingle_size` words still fills a shingle.
    padded = np.zeros(len(tokens.codes) + shingle_size * (len(texts) + 1), np.uint64)
    positions = np.arange(len(tokens.codes)) + shingle_size * tokens.text_numbers
    padded[positions] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[tokens.codes]
    hashes = np.zeros(len(padded) - shingle_size, np.uint64)
    for offset in range(shingle_size):
        hashes += padded[offset : offset - shingle_size]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    starts = tokens.bounds[:-1] + shingle_size * np.arange(len(texts))
    counts = np.where(
        tokens.lengths >= shingle_size,
        tokens.lengths - shingle_size + 1,
        tokens.lengths > 0,
    )
    return [
        distinct_sorted(np.sort(hashes[start:end]))
        for start, end in zip(starts, starts + counts)
    ]


def compute_signatures(sets: list[np.ndarray], n_hashes: int) -> list[np.ndarray]:
    """Return each set's MinHash signature: one key per coordinate, encoding that coordinate and its min-hash shingle."""
    multipliers = np.random.default_rng(0).integers(
        0, 1 << 32, (n_hashes, 1), np.uint32
    ) | np.uint32(1)
    coordinate_offsets = np.arange(n_hashes, dtype=np.uint64) * _HASH_MULTIPLIER

    def compute_signature(shingles: np.ndarray) -> np.ndarray:
        low_bits = shingles.astype(np.uint32)
        step = max(1, _MAX_BATCH_CELLS // len(shingles))
        min_indices = [
            (multipliers[start : start + step] * low_bits).argmin(axis=1)
            for start in range(0, n_hashes, step)
        ]
        return (shingles[np.concatenate(min_indices)] + coordinate_offsets).view(
            np.int64
        )

    return [
        compute_signature(shingles) if len(shingles) else np.empty(0, np.int64)
        for shingles in sets
    ]


def sketch(likeness: SimilarityConfig, texts: pa.Array) -> tuple[list, list, list]:
    """Return the size, 128-bit fingerprint and MinHash signature of each text's shingle set."""
    sets = shingle_sets(texts, likeness.shingle_words)
    return (
        [*map(len, sets)],
        [*map(xxhash.xxh3_128_digest, sets)],
        compute_signatures(sets, likeness.coordinates),
    )


def find_chunk_edges(
    likeness: SimilarityConfig, chunk: pa.Table
) -> list[tuple[int, int]]:
    """Return edges between `component` values that connect all matching probe (`probes`) and indexed (`resides`) rows.

    Each probe row merges only the posting lists for its prefix. Its other, longer lists are skipped: collisions
    are counted from the signatures, and only for the candidates already found. Candidates in the same component
    are also skipped, so a group of near duplicates costs one full set comparison per text.
    """
    components, labels = np.unique(chunk["component"].to_numpy(), return_inverse=True)
    # Shuffle the texts and recompute their shingle sets here, since the sets are larger and do not compress.
    text_batches = (
        chunk["text"][part].combine_chunks() for part in batch_slices(chunk["text"])
    )
    sets = [
        shingles
        for texts in text_batches
        for shingles in shingle_sets(texts, likeness.shingle_words)
    ]
    signatures = np.array(
        [
            np.resize(keys, likeness.coordinates)
            for keys in compute_signatures(sets, likeness.coordinates)
        ]
    )
    prefixes = chunk["prefix"].combine_chunks()
    keys = prefixes.values.to_numpy().tolist()
    prefixes = [keys[start:end] for start, end in pairwise(prefixes.offsets.to_numpy())]
    rows_by_key = defaultdict(list)
    for row in np.flatnonzero(chunk["resides"].to_numpy()):
        for key in prefixes[row]:
            rows_by_key[key].append(row)
    posting_lists = {key: np.array(members) for key, members in rows_by_key.items()}

    edges = []
    min_collisions = likeness.min_collisions
    for row in np.flatnonzero(chunk["probes"].to_numpy()):
        in_other_component = labels != labels[row]
        if not in_other_component.any():
            break
        shares_key = np.zeros(len(sets), bool)
        for key in posting_lists.keys() & prefixes[row]:
            shares_key[posting_lists[key]] = True
        candidates = np.flatnonzero(shares_key & in_other_component)
        for candidate in candidates[
            (signatures[candidates] == signatures[row]).sum(axis=1) >= min_collisions
        ]:
            if labels[candidate] != labels[row] and _meets_jaccard_threshold(
                sets[row], sets[candidate], likeness.percent
            ):
                low, high = sorted((labels[row], labels[candidate]))
                labels[labels == high] = low
    for component, root in zip(
        chunk["component"].to_pylist(), components[labels].tolist()
    ):
        if component != root:
            edges.append((component, root))
    return sorted(set(edges))


def _meets_jaccard_threshold(
    left: np.ndarray, right: np.ndarray, min_percent: int
) -> bool:
    if 100 * min(len(left), len(right)) < min_percent * max(len(left), len(right), 1):
        return False
    intersection_size = np.count_nonzero(
        right.take(right.searchsorted(left), mode="clip") == left
    )
    return 100 * intersection_size >= min_percent * (
        len(left) + len(right) - intersection_size
    )
