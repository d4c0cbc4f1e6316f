"""Tests for byte-level BPE, using tiktoken on unchunked text as the reference."""

import base64
import hashlib
import os
import struct
from pathlib import Path
from random import Random

import pytest
import tiktoken

from tests.llm.corpus import column, documents, read_sample_table
from tests.support import records, sample
from wickline.llm import queries
from wickline.llm.byte_bpe import DEFAULT_RANK_FILE, SPLIT_PATTERN, ByteBpe
from wickline.llm.tables import DOCUMENTS


@pytest.fixture(scope="module")
def plain():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE).read_text().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)
    }
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_chunking_does_not_change_tokens(spark, plain):
    parts = [
        *" \n\t\r\x1c\x85\xa0　'.-1é语。\U0001f600",
        "  ",
        "'s",
        "'ll",
        "it",
        "é",
        "<|endoftext|>",
    ]
    texts = ["".join(Random(seed).choices(parts, k=seed)) for seed in range(300)]
    tokenizer = ByteBpe(chunk_chars=3)
    decoded = tokenizer.decode(tokenizer.encode(documents(spark, [*texts, None])))
    assert column(decoded, "token_ids") == [*map(plain, texts), []]
    assert column(decoded, "decoded") == [*map(str.encode, texts), b""]


def test_very_long_pretokens_round_trip(spark):
    texts = [" " * 1_200_000 + "x", "ab" * 200_000, "语，" * 100_000]
    assert column(ByteBpe().round_trip(documents(spark, texts)), "decoded") == [
        *map(str.encode, texts)
    ]


def test_partial_utf8_tokens_decode_to_raw_bytes(spark, plain):
    df = spark.createDataFrame(
        [(0, plain("\U0001f600")[:1]), (1, None)], "doc_id int, token_ids array<int>"
    )
    assert column(ByteBpe().decode(df), "decoded") == ["\U0001f600".encode()[:3], b""]


def test_decode_skips_null_token_ids(spark, plain):
    token_lists = [[*plain("one"), None, *plain(" two")], [None], []]
    df = spark.createDataFrame(
        [*enumerate(token_lists)], "doc_id int, token_ids array<bigint>"
    )
    assert column(ByteBpe().decode(df), "decoded") == [b"one two", b"", b""]


def test_sample_digests_match_reference(spark, plain):
    def compute_digests(doc_id, text):
        ids = plain(text)
        return (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(data).hexdigest()
                for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
            ),
        )

    docs = read_sample_table(DOCUMENTS)
    assert records(
        queries.token_round_trip(spark, sample("sf0.01")), "doc_id"
    ) == sorted(map(compute_digests, docs.doc_id, docs.text))
