"""A persisted positional inverted index over a corpus, with exact phrase and proximity search.

The index is partitioned by document. Each Parquet row is a segment holding the posting lists for a few megabytes
of whole documents. Building and searching the segments therefore need no shuffle, and a term that appears in every
document adds no skew. Terms are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters
lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from wickline import runtime
from wickline.llm.batches import (
    arrow_schema,
    distinct_sorted,
    concat_ranges,
    batch_slices,
    slices_by_size,
    text_or_empty,
)
from wickline.llm.words import NOT_ALPHANUMERIC, concat_bytes, index_in, split_words
from wickline.sources.tables import to_ddl

QUERY_BLOCK_BYTES = runtime.Limit("spark.wickline.llm.queryBlockBytes", 4 << 20)

# Word positions run consecutively across a segment's documents. `terms` holds space-terminated terms, `frequencies`
# the length of each posting list, and `gaps` the delta-encoded posting lists. The last two are 32-bit integers.
_SEGMENT_FIELDS = {
    "doc_ids": "array<bigint>",
    "lengths": "array<bigint>",
    "terms": "binary",
    "frequencies": "binary",
    "gaps": "binary",
}
_MATCH_FIELDS = {
    "segment": "bigint",
    "slot": "int",
    "doc_id": "bigint",
    "item_id": "string",
    "exact": "boolean",
    "start": "bigint",
    "end": "bigint",
}
# Segments are large rows, so the writer must check the row group size after every row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}
_CANDIDATES_PER_BATCH = 1 << 19
_LOW_BITS_MASK = (1 << 32) - 1


class PositionalIndex:
    """An index stored in a directory. `segment` and `slot` identify an indexed row, even if its id is not unique."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._segments = spark.read.schema(
            to_ddl({"segment": "bigint", **_SEGMENT_FIELDS})
        ).parquet(path)

    @classmethod
    def build(cls, docs: DataFrame, path: str | None = None) -> PositionalIndex:
        """Index every word of `docs` into the new directory `path`, by default under the shared directory."""
        path = runtime.resolve_output_dir(docs.sparkSession, path)
        texts_df = docs.select(
            col("doc_id").cast("bigint"), text_or_empty().alias("text")
        )
        segments_df = texts_df.mapInArrow(
            partial(_build_segments, arrow_schema(_SEGMENT_FIELDS)),
            to_ddl(_SEGMENT_FIELDS),
        )
        segments_df.withColumn("segment", monotonically_increasing_id()).write.options(
            **_PARQUET_OPTIONS
        ).parquet(path)
        return cls(docs.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return `segment`, `slot`, `doc_id` and `n_words` for each indexed row."""
        exploded_df = self._segments.selectExpr(
            "segment", "posexplode(arrays_zip(doc_ids, lengths)) AS (slot, doc)"
        )
        return exploded_df.selectExpr(
            "segment", "slot", "doc.doc_ids AS doc_id", "doc.lengths AS n_words"
        )

    def search(self, items: DataFrame, window: int, slop: int = 0) -> DataFrame:
        """Return n-gram matches for `items` (`item_id`, `text`) as word positions `start` to `end`, end exclusive.

        An n-gram is `window` consecutive words of an item, or the whole item if it is shorter. It matches where its
        words appear in order with at most `slop` intervening words, and is `exact` if there are none. Overlapping
        matches with the same item and `exact` value are merged into one row. Items are deduplicated and broadcast
        in blocks based on their measured size, so there is no limit on their number.
        """
        items = runtime.checkpoint_with_metrics(
            items.select(
                col("item_id").cast("string"), text_or_empty().alias("text")
            ).distinct()
        )
        n_blocks = items.size_bytes // QUERY_BLOCK_BYTES.get(self._spark) + 1

        def search_block(block_id: int) -> DataFrame:
            block = items.rows.where(
                f"pmod(xxhash64(item_id, text), {n_blocks}) = {block_id}"
            ).toArrow()
            phrases = self._spark.sparkContext.broadcast(
                tuple(_Phrases.of(block, window))
            )
            return self._segments.mapInArrow(
                partial(_search_segments, phrases, slop, arrow_schema(_MATCH_FIELDS)),
                to_ddl(_MATCH_FIELDS),
            )

        return reduce(DataFrame.union, map(search_block, range(n_blocks)))


def _build_segments(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in batch_slices(batch["text"]):
            words = split_words(batch["text"][chunk], NOT_ALPHANUMERIC)
            positions = (
                np.sort(
                    words.codes.astype(np.int64) << 32 | np.arange(len(words.codes))
                )
                & _LOW_BITS_MASK
            )
            segment = (
                batch["doc_id"][chunk].to_pylist(),
                words.lengths,
                concat_bytes(words.vocabulary, b" ")[0].tobytes(),
                np.bincount(words.codes).astype("<i4").tobytes(),
                np.diff(positions, prepend=0).astype("<i4").tobytes(),
            )
            yield pa.record_batch([[value] for value in segment], schema)


class _Phrases(NamedTuple):
    """The distinct n-grams in a block of query items.

    Phrase `p` is row `p` of `words`, stored as indices into `terms` and right-padded with -1. The items that
    contain it are `owners[bounds[p]:bounds[p + 1]]`, stored as indices into `item_ids`.
    """

    terms: pa.Array
    words: np.ndarray
    owners: np.ndarray
    bounds: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window: int) -> _Phrases:
        words = split_words(items["text"].combine_chunks(), NOT_ALPHANUMERIC)
        encoded_ids = (
            items["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        ngram_counts = np.where(
            words.lengths >= window, words.lengths - window + 1, words.lengths > 0
        )
        item_idx = np.repeat(np.arange(len(items)), ngram_counts)
        positions = concat_ranges(words.bounds[:-1], ngram_counts)[:, None] + np.arange(
            window
        )
        ngrams = np.where(
            positions < words.bounds[item_idx + 1, None],
            words.codes.take(positions, mode="clip"),
            -1,
        )
        phrases, phrase_ids = np.unique(ngrams, axis=0, return_inverse=True)
        phrase_item_keys = distinct_sorted(
            np.sort(phrase_ids.ravel() << 32 | encoded_ids.indices.to_numpy()[item_idx])
        )
        bounds = (phrase_item_keys >> 32).searchsorted(np.arange(len(phrases) + 1))
        return cls(
            words.vocabulary,
            phrases,
            phrase_item_keys & _LOW_BITS_MASK,
            bounds,
            encoded_ids.dictionary,
        )

    def with_owners(
        self, matched_phrase_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pair each index into `matched_phrase_ids` (sorted ascending) with every item that contains its phrase.

        Thousands of items may share a phrase that is frequent in the corpus, so the output is batched without
        splitting any item across batches.
        """
        phrase_ids, starts, counts = np.unique(
            matched_phrase_ids, return_index=True, return_counts=True
        )
        n_owners = self.bounds[phrase_ids + 1] - self.bounds[phrase_ids]
        item_idx = self.owners[concat_ranges(self.bounds[phrase_ids], n_owners)]
        order = np.argsort(item_idx)
        item_idx = item_idx[order]
        starts = np.repeat(starts, n_owners)[order]
        counts = np.repeat(counts, n_owners)[order]
        for item_slice in slices_by_size(
            np.bincount(item_idx, counts), _CANDIDATES_PER_BATCH
        ):
            chunk = slice(*item_idx.searchsorted([item_slice.start, item_slice.stop]))
            yield concat_ranges(starts[chunk], counts[chunk]), np.repeat(
                item_idx[chunk], counts[chunk]
            )


class _Postings:
    """A segment's posting lists, stored as one sorted array of `term << 32 | position`."""

    def __init__(self, frequencies: bytes, gaps: bytes) -> None:
        self._frequencies = np.frombuffer(frequencies, "<i4").astype(np.int64)
        self._first = np.cumsum(self._frequencies) - self._frequencies
        term_ids = np.repeat(np.arange(len(self._frequencies)), self._frequencies)
        self._keys = np.append(
            term_ids << 32 | np.cumsum(np.frombuffer(gaps, "<i4")), 1 << 62
        )

    def find(self, phrases: np.ndarray, slop: int) -> Iterator[np.ndarray]:
        """Yield batches of matches as arrays with three rows: phrase id, start position and end position."""
        term_frequencies = np.where(
            phrases < 0, _LOW_BITS_MASK, self._frequencies[phrases]
        )
        rarest_first = term_frequencies.argsort(axis=1)
        for chunk in slices_by_size(
            term_frequencies.min(axis=1) * (slop + 1), _CANDIDATES_PER_BATCH
        ):
            phrase_ids, starts = self._anchors(
                phrases,
                np.arange(chunk.start, chunk.stop),
                rarest_first[chunk, 0],
                slop,
            )
            for offsets_by_phrase in rarest_first.T[1:]:
                offsets = offsets_by_phrase[phrase_ids]
                term_ids = phrases[phrase_ids, offsets]
                within_slop = (term_ids < 0) | (
                    self._next(term_ids, starts + offsets) <= starts + offsets + slop
                )
                phrase_ids = phrase_ids[within_slop]
                starts = starts[within_slop]
            # Verify the remaining candidates from left to right, greedily matching the next occurrence of each term.
            ends = starts
            for offset, terms_by_phrase in enumerate(phrases.T):
                term_ids = terms_by_phrase[phrase_ids]
                ends = np.where(term_ids < 0, ends, self._next(term_ids, ends) + 1)
                within_slop = ends - starts <= offset + 1 + (slop if offset else 0)
                phrase_ids = phrase_ids[within_slop]
                starts = starts[within_slop]
                ends = ends[within_slop]
            yield np.stack([phrase_ids, starts, ends])

    def _anchors(
        self,
        phrases: np.ndarray,
        phrase_ids: np.ndarray,
        offsets: np.ndarray,
        slop: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate phrase ids and start positions from the posting list of each phrase's term at `offsets`."""
        term_ids = phrases[phrase_ids, offsets]
        counts = self._frequencies[term_ids]
        max_starts = (
            self._keys[concat_ranges(self._first[term_ids], counts)] & _LOW_BITS_MASK
        ) - np.repeat(offsets, counts)
        starts = max_starts[:, None] - np.arange(slop + 1)
        keys = distinct_sorted(
            np.sort(
                (np.repeat(phrase_ids, counts)[:, None] << 32 | starts)[starts >= 0]
            )
        )
        return keys >> 32, keys & _LOW_BITS_MASK

    def _next(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after `positions`, or a value beyond all positions if it has none."""
        return self._keys[self._keys.searchsorted(term_ids << 32 | positions)] - (
            term_ids << 32
        )


def _search_segments(
    block: Broadcast, slop: int, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    phrases = _Phrases(*block.value)
    for batch in batches:
        for row_idx in range(len(batch)):
            segment = {name: batch[name][row_idx] for name in batch.column_names}
            terms = pc.split_pattern(
                batch["terms"][row_idx : row_idx + 1], " "
            ).flatten()
            local_term_ids = np.append(index_in(phrases.terms, terms), -1)[
                phrases.words
            ]
            candidate_ids = np.flatnonzero(
                ((local_term_ids >= 0) | (phrases.words < 0)).all(axis=1)
            )
            if not len(candidate_ids):
                continue
            postings = _Postings(
                segment["frequencies"].as_buffer(), segment["gaps"].as_buffer()
            )
            matched_idx, starts, ends = np.concatenate(
                [*postings.find(local_term_ids[candidate_ids], slop)], axis=1
            )
            doc_bounds = np.append(0, np.cumsum(segment["lengths"].values.to_numpy()))
            for slots, item_idx, *match_columns in _merge_matches(
                phrases, doc_bounds, candidate_ids[matched_idx], starts, ends
            ):
                id_columns = (
                    np.full(len(slots), segment["segment"].as_py()),
                    slots,
                    segment["doc_ids"].values.take(slots),
                )
                yield pa.record_batch(
                    [*id_columns, phrases.item_ids.take(item_idx), *match_columns],
                    schema,
                )


def _merge_matches(
    phrases: _Phrases,
    doc_bounds: np.ndarray,
    phrase_ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of merged matches as (slot, item, exact, start, end), dropping matches that span documents."""
    within_doc = ends <= doc_bounds[doc_bounds.searchsorted(starts, "right")]
    phrase_ids = phrase_ids[within_doc]
    starts = starts[within_doc]
    ends = ends[within_doc]
    is_exact = ends - starts == (phrases.words[phrase_ids] >= 0).sum(axis=1)
    for match_idx, item_idx in phrases.with_owners(phrase_ids):
        # Pack (item, exact) into the high bits to keep groups disjoint, so one running maximum handles every group.
        group_keys = (2 * item_idx + is_exact[match_idx]) << 32
        start_keys, end_keys = _merged(
            group_keys | starts[match_idx], group_keys | ends[match_idx]
        )
        slots = doc_bounds.searchsorted(start_keys & _LOW_BITS_MASK, "right") - 1
        doc_positions = (
            (keys & _LOW_BITS_MASK) - doc_bounds[slots]
            for keys in (start_keys, end_keys)
        )
        yield slots.astype(np.int32), start_keys >> 33, (
            start_keys >> 32
        ) % 2 == 1, *doc_positions


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping intervals and return their starts and ends in ascending order."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_first = starts >= np.append(0, max_ends)[:-1]
    return starts[is_first], max_ends[np.roll(is_first, -1)]
