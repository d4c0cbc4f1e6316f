"""Finding and redacting personal data with patterns and a skip-chain conditional random field.

Patterns find what has a fixed form. The field adds names, secrets and identifying numbers, which take context
to recognise, and carries each finding to the other places in the document where it recurs without context.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from wickline.llm import crf, skip_chain
from wickline.llm.batches import (
    with_struct_fields,
    make_batch_udf,
    batch_slices,
    text_or_empty,
)
from wickline.llm.pii_examples import AnnotatedText, generate_examples
from wickline.llm.pii_patterns import KINDS, Span, find_pattern_spans
from wickline.llm.sampling import SampleSize, stratified_sample
from wickline.llm.skip_chain import LABELS
from wickline.llm.words import NOT_ALPHANUMERIC, split_words

ALL_KINDS = (*KINDS, *LABELS[1:])
SAMPLE = SampleSize(rows=600, text_bytes=4 << 20)

_COMMON_WORDS = 5_000
_SPAN_FIELDS = {"spans": "array<struct<kind: string, start: bigint, end: bigint>>"}


class Tagger(NamedTuple):
    potentials: crf.Potentials
    common_words: pa.Array


def fit(
    docs: DataFrame,
    annotated: Sequence[AnnotatedText] = (),
    sample: SampleSize = SAMPLE,
) -> Tagger:
    """Train on a `sample` of `docs` with made-up personal data put in, and on any `annotated` texts of your own.

    Every sampled text is trained on from end to end, in passages of 40 words, so `sample` is the only bound.
    The everyday words are counted over all of `docs`.
    """
    sampled = stratified_sample(docs, docs.selectExpr("doc_id", "0 AS label"), sample)
    return fit_texts(sampled.texts, sample.rows, annotated, find_common_words(docs))


def find_common_words(docs: DataFrame) -> pa.Array:
    """Return the top 5,000 words across all documents by descending frequency, breaking ties alphabetically."""
    counts_df = docs.select(text_or_empty().alias("text")).mapInArrow(
        _count_words_in_batches, "word string, uses bigint"
    )
    totals_df = counts_df.groupBy("word").agg(F.sum("uses").alias("uses"))
    return _most_common_words(
        totals_df.orderBy(desc("uses"), "word").limit(_COMMON_WORDS).toArrow()
    )


def find_spans(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add a `spans` column of `kind`, `start` and `end` (in code points), sorted in `ALL_KINDS` order, then by start.

    Regex matches of different kinds may overlap. CRF spans never overlap any other span.
    """
    return with_struct_fields(
        docs,
        make_batch_udf(lambda texts: [tag_texts(tagger, texts)], _SPAN_FIELDS)(
            text_or_empty()
        ),
    )


def redact(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each span in `text` with its kind, e.g. `<EMAIL>`. Overlapping spans are merged; nulls are preserved."""
    return with_struct_fields(
        docs,
        make_batch_udf(partial(_redact_texts, tagger), {"text": "string"})(
            col("text").cast("string")
        ),
    )


def fit_texts(
    texts: pa.Array,
    min_synthetic: int,
    annotated: Sequence[AnnotatedText] = (),
    common_words: pa.Array | None = None,
) -> Tagger:
    """Train a tagger on `texts`. Unless supplied from a larger corpus, `common_words` is computed from `texts`."""
    if common_words is None:
        common_words = _most_common_words(pa.table(_word_counts(texts)))

    function_words = common_words[: skip_chain.N_FUNCTION_WORDS].to_pylist()
    examples = [
        *generate_examples(texts.to_pylist(), min_synthetic, function_words),
        *annotated,
    ]
    pattern_spans = [find_pattern_spans(example.text) for example in examples]
    chain = skip_chain.build(
        pa.array([example.text for example in examples]), pattern_spans, common_words
    )
    labels = np.zeros(len(chain.text), int)
    for text_idx, (example, matches) in enumerate(zip(examples, pattern_spans)):
        number_spans = [
            match._replace(kind="number")
            for match in matches
            if match.kind in ("card", "phone")
        ]
        for span in [*number_spans, *example.spans]:
            labels[chain.nodes_in(text_idx, span)] = LABELS.index(span.kind)
    potentials = crf.train(
        chain.graph, labels, len(LABELS), skip_chain.N_FEATURES, skip_chain.N_EDGE_KINDS
    )
    return Tagger(potentials, common_words)


def tag_texts(tagger: Tagger, texts: pa.Array) -> list[list[Span]]:
    """Return the PII spans detected in each text."""
    candidate_mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    spans = [
        find_pattern_spans(texts[text_idx].as_py()) if is_candidate else []
        for text_idx, is_candidate in enumerate(candidate_mask)
    ]
    chain = skip_chain.build(texts, spans, tagger.common_words)
    labels = crf.marginals(chain.graph, tagger.potentials)[0].argmax(axis=0)
    for text_idx, matches in enumerate(spans):
        for match in matches:
            labels[chain.nodes_in(text_idx, match)] = 0

    is_run_start = ~(chain.continues & (labels == np.roll(labels, 1)))
    first_nodes = np.flatnonzero(is_run_start & (labels > 0))
    last_nodes = np.flatnonzero(np.roll(is_run_start, -1) & (labels > 0))
    columns = (
        labels[first_nodes],
        chain.text[first_nodes],
        chain.start[first_nodes],
        chain.end[last_nodes],
    )
    crf_spans = zip(*(values.tolist() for values in columns))
    for label, text_idx, start, end in sorted(crf_spans):
        spans[text_idx].append(Span(LABELS[label], start, end))
    return spans


def _word_counts(texts: pa.Array) -> pa.RecordBatch:
    words = split_words(texts, NOT_ALPHANUMERIC, lower=False)
    return pa.record_batch(
        {"word": words.vocabulary.cast(pa.string()), "uses": np.bincount(words.codes)}
    )


def _count_words_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (
        _word_counts(batch["text"][chunk])
        for batch in batches
        for chunk in batch_slices(batch["text"])
    )


def _most_common_words(counts: pa.Table) -> pa.Array:
    return counts.sort_by([("uses", "descending"), ("word", "ascending")])["word"][
        :_COMMON_WORDS
    ].combine_chunks()


def _redact_texts(tagger: Tagger, texts: pa.Array) -> list[list[str | None]]:
    redacted = texts.to_pylist()
    for text_idx, spans in enumerate(tag_texts(tagger, texts)):
        if spans:
            text, parts, cursor = redacted[text_idx], [], 0
            for kind, start, end in sorted(spans, key=lambda span: span.start):
                if start >= cursor:
                    parts += [text[cursor:start], f"<{kind.upper()}>"]
                cursor = max(cursor, end)
            redacted[text_idx] = "".join([*parts, text[cursor:]])
    return [redacted]
