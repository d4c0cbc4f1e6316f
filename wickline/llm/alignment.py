"""Longest common subsequence (LCS) in linear memory (Hirschberg, 1975)."""

from __future__ import annotations

from collections.abc import Hashable, Sequence

import numpy as np


def lcs_indices(first: Sequence[Hashable], second: Sequence[Hashable]) -> list[int]:
    """Return the ascending indices in `first` of a longest common subsequence of `first` and `second`."""
    codes = {item: code for code, item in enumerate(set(first) & set(second))}
    positions = [pos for pos, item in enumerate(first) if item in codes]
    left = [codes[first[pos]] for pos in positions]
    right = [codes[item] for item in second if item in codes]
    if left == right:
        return positions
    return [positions[index] for index in _align(np.array(left), np.array(right), 0)]


def _align(left: np.ndarray, right: np.ndarray, offset: int) -> list[int]:
    size = min(len(left), len(right))
    prefix_len = np.append(left[:size] != right[:size], True).argmax()
    matches, left, right, offset = (
        [*range(offset, offset + prefix_len)],
        left[prefix_len:],
        right[prefix_len:],
        offset + prefix_len,
    )
    if len(left) <= 1 or not len(right):
        return matches + [offset for item in left if item in right]
    mid = len(left) // 2
    split = (
        _lcs_lengths(left[:mid], right)
        + _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
    ).argmax()
    return (
        matches
        + _align(left[:mid], right[:split], offset)
        + _align(left[mid:], right[split:], offset + mid)
    )


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length between `left` and each prefix of `right`."""
    row = np.zeros(len(right) + 1, np.int32)
    for item in left:
        np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (right == item)), out=row[1:]
        )
    return row
