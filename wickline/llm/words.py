"""Vectorized word tokenization of text batches that avoids creating a Python object per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Separator bytes for the two tokenization schemes used by the operators.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


class TokenizedBatch(NamedTuple):
    """Dictionary-encoded words. Word `i` is `vocabulary[codes[i]]`; text `t` spans words `bounds[t]:bounds[t + 1]`.

    `data` holds the concatenated, newline-terminated texts, and `starts` holds each word's byte offset into it.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    data: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def text_numbers(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)


def split_words(
    texts: pa.Array, separators: bytes, lower: bool = True
) -> TokenizedBatch:
    """Split texts on the ASCII `separators`, lowercasing ASCII letters if `lower` is true."""
    data, offsets = concat_bytes(texts, b"\n")
    raw = data.tobytes()
    in_word = np.frombuffer(
        raw.translate(bytes(code not in separators for code in range(256))), bool
    )
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    word_bytes = raw.translate(bytes(range(256)).lower() if lower else None, separators)
    buffers = [
        None,
        pa.py_buffer(np.append(0, np.cumsum(ends - starts))),
        pa.py_buffer(word_bytes),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    return TokenizedBatch(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        starts.searchsorted(offsets),
        starts,
        data,
    )


def concat_bytes(texts: pa.Array, terminator: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts, each followed by `terminator`, and their boundary offsets."""
    terminated = wrap_bytes(texts, b"", terminator)
    _, offsets, data = terminated.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(terminated) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def wrap_bytes(values: pa.Array, prefix: bytes, suffix: bytes) -> pa.Array:
    """Add `prefix` and `suffix` to each value's bytes, treating nulls as empty."""
    prefix, suffix, separator = (
        pa.scalar(part, pa.large_binary()) for part in (prefix, suffix, b"")
    )
    return pc.binary_join_element_wise(
        prefix,
        values.cast(pa.large_binary()),
        suffix,
        separator,
        null_handling="replace",
    )


def index_in(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in `value_set`, or -1 if it is not found."""
    return pc.index_in(values, value_set.cast(values.type)).fill_null(-1).to_numpy()


def replace_unicode_punctuation(texts: pa.Array) -> pa.Array:
    """Replace Unicode quotes, dashes and spaces with ASCII spaces so they separate words, preserving byte offsets."""
    texts = pc.replace_substring_regex(texts, r"[\x{2000}-\x{206F}]", "   ")
    return pc.replace_substring_regex(texts, r"[\x{A0}\x{A1}\x{AB}\x{BB}\x{BF}]", "  ")
