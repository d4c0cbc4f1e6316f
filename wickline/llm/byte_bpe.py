"""Byte-level BPE encoding and decoding with tiktoken, from a local rank file."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact

from wickline.llm.batches import with_struct_fields, make_batch_udf, text_or_empty

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern: contractions, letters, numbers, other symbols and whitespace are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Pre-tokenization always splits between these character pairs, regardless of context, so they are safe chunk boundaries.
_SAFE_BOUNDARY = r"\S[ \n]|\p{L}[\p{P}\p{Nd}]|\p{Nd}\p{P}"
_NO_SPLIT_PATTERN = r"(?s).+"


class ByteBpe:
    """A byte-level BPE tokenizer without special tokens. The rank file is only needed on the submitting machine.

    `rank_file` has a base64 token and its rank on each line, and defaults to `DEFAULT_RANK_FILE` in the directory
    given by the TOKENIZER_DIR environment variable. Texts are split into chunks of about `chunk_chars` characters,
    which bounds memory use without affecting the tokens.
    """

    def __init__(self, rank_file: str | None = None, chunk_chars: int = 16_384) -> None:
        with open(
            rank_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE),
            "rb",
        ) as file:
            entries = [line.split() for line in file if line.strip()]
        self._codec = _Codec(
            {base64.b64decode(token): int(rank) for token, rank in entries}, chunk_chars
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize `text` and add the result as `token_ids`."""
        return with_struct_fields(
            docs,
            make_batch_udf(self._codec.encode, {"token_ids": "array<int>"})(
                text_or_empty()
            ),
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Add `decoded`, the raw bytes of `token_ids`. These are invalid UTF-8 if the ids cover only part of a character.

        A null list or id produces no bytes. An out-of-vocabulary id fails the job, as it indicates a vocabulary mismatch.
        """
        return with_struct_fields(
            df,
            make_batch_udf(self._codec.decode, {"decoded": "binary"})(
                array_compact("token_ids")
            ),
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode in one step, also adding `packed_ids`: the token ids as little-endian 32-bit integers."""
        fields = {
            "token_ids": "array<int>",
            "packed_ids": "binary",
            "decoded": "binary",
        }
        return with_struct_fields(
            docs, make_batch_udf(self._codec.round_trip, fields)(text_or_empty())
        )


class _Codec:
    """Tokenizer state that is serialized to executors, where the encoders are built lazily."""

    def __init__(self, ranks: dict[bytes, int], chunk_chars: int) -> None:
        self._ranks = ranks
        self._chunk_chars = chunk_chars
        self._encoders: dict[str, tiktoken.Encoding] = {}

    def encode(self, texts: pa.Array) -> list[list[np.ndarray]]:
        return [
            [
                np.concatenate([np.array(ids, np.int32) for ids in self._encode(text)])
                for text in texts.to_pylist()
            ]
        ]

    def decode(self, id_lists: pa.Array) -> list[list[bytes]]:
        ids = id_lists.values.to_numpy()
        decode = self._encoder(SPLIT_PATTERN).decode_bytes
        chunk_bounds = (
            [*range(start, end, self._chunk_chars), end]
            for start, end in pairwise(id_lists.offsets.to_numpy())
        )
        return [
            [
                b"".join(
                    decode(ids[start:end].tolist()) for start, end in pairwise(bounds)
                )
                for bounds in chunk_bounds
            ]
        ]

    def round_trip(self, texts: pa.Array) -> list:
        (encoded,) = self.encode(texts)
        id_lists = pa.array(encoded, pa.list_(pa.int32()))
        return [
            id_lists,
            [ids.astype("<u4").tobytes() for ids in encoded],
            *self.decode(id_lists),
        ]

    def _encode(self, text: str) -> Iterator[list[int]]:
        for chunk in self._chunks(text):
            if len(chunk) <= 2 * self._chunk_chars:
                yield self._encoder(SPLIT_PATTERN).encode_ordinary(chunk)
            else:
                # Pre-tokenize here, since a very long piece would overflow the stack of tiktoken's regex engine.
                encoder = self._encoder(_NO_SPLIT_PATTERN)
                yield [
                    token
                    for piece in regex.findall(SPLIT_PATTERN, chunk)
                    for token in encoder.encode_ordinary(piece)
                ]

    def _chunks(self, text: str) -> Iterator[str]:
        start = 0
        while (pos := start + self._chunk_chars) < len(text) and (
            boundary := regex.search(_SAFE_BOUNDARY, text, pos=pos)
        ):
            yield text[start : boundary.start() + 1]
            start = boundary.start() + 1
        yield text[start:]

    def _encoder(self, pattern: str) -> tiktoken.Encoding:
        if pattern not in self._encoders:
            self._encoders[pattern] = tiktoken.Encoding(
                "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
            )
        return self._encoders[pattern]
