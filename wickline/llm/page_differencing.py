"""Extract the main text of web pages by diffing each page against its nearest URLs to remove the site template.

Pages are sorted by host and path. Each page's lines are aligned with those of its neighbours on the same host by
longest common subsequence (LCS), and shared lines are removed. Diffing cannot detect adverts and comments that
vary between pages, so lines that the markup identifies as boilerplate are removed too.

Each page is parsed once and materialized. Only outlines (line hashes and sizes) are compared, and identical pages
are deduplicated per host. The sorted pages are range-partitioned into equal-sized blocks that overlap by a few
pages, which spreads a large host over many tasks. A page with near-duplicate neighbours is replicated to every
block of its host.
"""

from __future__ import annotations

import json
from array import array
from bisect import bisect_left, bisect_right
from collections import Counter, deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, chain, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, desc, lpad

from wickline import runtime
from wickline.llm.alignment import lcs_indices
from wickline.llm.batches import arrow_schema, batch_slices, text_or_empty
from wickline.llm.html_lines import Line, extract_lines
from wickline.llm.urls import extract_host, extract_path
from wickline.sources.tables import Schema, to_ddl

BLOCK_PAGES = runtime.Limit("spark.wickline.llm.blockPages", 50_000)

_MAX_BLOCKS = 100_000
_ROWS_PER_BATCH = 256
_PROSE_CHARS = 80

# A line inside a page's article is removed only if all neighbours share it and there are at least this many of them.
_ARTICLE_EVIDENCE_COUNT = 3

_PACKED_LINE_DTYPE = np.dtype("u8, u4, ?")

_OUTLINE_FIELDS = {"variant": "binary", "key": "binary", "outline": "binary"}
_PARSED_FIELDS = {
    **_OUTLINE_FIELDS,
    "page_id": "bigint",
    "url": "string",
    "lines": "binary",
}
_BLOCK_ASSIGNMENT_FIELDS = {
    "block": "int",
    "host": "binary",
    "is_own": "boolean",
    **_OUTLINE_FIELDS,
}
_DIFF_RESULT_FIELDS = {"variant": "binary", "n_neighbours": "int", "shared": "binary"}
_COMPARISON_FIELDS = {**_DIFF_RESULT_FIELDS, "key": "binary", "outline": "binary"}
_PAIR_FIELDS = {**_OUTLINE_FIELDS, "other_key": "binary", "places": "array<int>"}
_EXTRACTED_FIELDS = {
    "page_id": "bigint",
    "url": "string",
    "text": "string",
    "n_neighbours": "int",
    "n_shared_lines": "int",
}


def extract_text(pages: DataFrame, reach: int = 3) -> DataFrame:
    """Return `page_id`, `url` and `text` (newline-joined text blocks; empty for null or empty `html`) for each row.

    Pages of a host with identical lines are compared as one, at the first one's position; ties on path break by id.
    Each page is compared with the nearest `reach` pages on either side that are not near-duplicates, at any distance.
    Also returns `n_neighbours`, the number of pages compared, and `n_shared_lines`, the number of lines removed by
    diffing. A page with no host, or with no differing page on its host, is cleaned using its markup only.
    """
    url = col("url").cast("string")
    page_id = col("page_id").cast("bigint")
    sort_key = concat_ws(
        "\0", extract_host(url), extract_path(url), lpad(F.hex(page_id), 16, "0")
    ).cast("binary")
    keyed_df = pages.select(
        sort_key.alias("key"), page_id, url, text_or_empty("html").alias("html")
    )
    parsed_df = runtime.materialize_to_table(
        _map_partitions(keyed_df, _parse, _PARSED_FIELDS)
    )
    distinct_df = parsed_df.groupBy("variant").agg(
        F.min("key").alias("key"), F.first("outline").alias("outline")
    )
    distinct_df = runtime.materialize_to_table(
        distinct_df.withColumn("key", concat("key", "variant"))
    )

    blocks = _BlockBoundaries.of(distinct_df.select("key"), reach)
    assigned_df = _map_partitions(
        distinct_df, partial(_deal, blocks), _BLOCK_ASSIGNMENT_FIELDS
    )
    compared_df = runtime.materialize_to_table(
        _map_partitions(
            blocks.arrange(assigned_df, "key"),
            partial(_compare_adjacent_pages, reach),
            _COMPARISON_FIELDS,
        )
    )
    diffs_df = compared_df.where("key IS NULL").select(*_DIFF_RESULT_FIELDS)
    unresolved_df = compared_df.where("key IS NOT NULL").select(*_OUTLINE_FIELDS)
    if not unresolved_df.isEmpty():
        candidates_df = assigned_df.where("is_own").union(
            _map_partitions(
                unresolved_df,
                partial(_replicate_to_host_blocks, blocks),
                _BLOCK_ASSIGNMENT_FIELDS,
            )
        )
        pairs_df = _map_partitions(
            blocks.arrange(candidates_df, "host", desc("is_own"), "key"),
            partial(_find_differing_neighbours, reach),
            _PAIR_FIELDS,
        )
        pairs_df = pairs_df.repartition("variant").sortWithinPartitions(
            "variant", "other_key"
        )
        diffs_df = diffs_df.union(
            _map_partitions(
                pairs_df, partial(_compare_distant_pages, reach), _DIFF_RESULT_FIELDS
            )
        )

    lines_df = parsed_df.select("variant", "page_id", "url", "lines")
    joined_df = runtime.size_aware_join(
        lines_df,
        runtime.checkpoint_with_metrics(diffs_df),
        ["variant"],
        "left",
        ["page_id", "url"],
    )
    return _map_partitions(
        joined_df.select("page_id", "url", "n_neighbours", "shared", "lines"),
        _extract_page_texts,
        _EXTRACTED_FIELDS,
    )


def main_text(
    lines: Sequence[Line], neighbours: Iterable[Sequence[Line]]
) -> tuple[str, int, int]:
    """Return a page's main text, the number of neighbours compared and the number of shared lines."""
    outline = _Outline.of(lines)
    alignments = outline.alignments(
        _Outline.of(neighbour).hashes for neighbour in neighbours
    )
    shared_mask = outline.shared(alignments)
    return _build_text(lines, shared_mask), len(alignments), sum(shared_mask)


class _Outline(NamedTuple):
    """The per-line features used to diff a page. Boilerplate lines have size 0."""

    hashes: list[int]
    sizes: list[int]
    in_article: list[bool]

    @classmethod
    def of(cls, lines: Sequence[Line]) -> _Outline:
        hashes = [xxhash.xxh3_64_intdigest(line.text.encode()) for line in lines]
        sizes = [0 if line.is_furniture else len(line.text) for line in lines]
        return cls(hashes, sizes, [line.in_article for line in lines])

    @classmethod
    def unpack(cls, packed: bytes) -> _Outline:
        lines = np.frombuffer(packed, _PACKED_LINE_DTYPE)
        return cls(*(lines[name].tolist() for name in _PACKED_LINE_DTYPE.names))

    def pack(self) -> bytes:
        return np.array([*zip(*self)], _PACKED_LINE_DTYPE).tobytes()

    def alignments(self, neighbour_hashes: Iterable[Sequence[int]]) -> list[list[int]]:
        """Return the indices of the lines shared with each neighbour that is not a near-duplicate of this page."""
        # A neighbour that shares most of the content is a near-duplicate and gives no evidence about the template.
        duplicate_threshold = sum(self.sizes) * (0.5 if any(self.in_article) else 0.9)
        alignments = (lcs_indices(self.hashes, hashes) for hashes in neighbour_hashes)
        return [
            indices
            for indices in alignments
            if sum(self.sizes[i] for i in indices) < duplicate_threshold
        ]

    def shared(self, alignments: list[list[int]]) -> bytes:
        """Return a mask with one byte per line: 1 if the line is in enough `alignments` to count as template."""
        votes = Counter(chain.from_iterable(alignments))
        min_votes = {
            True: max(len(alignments), _ARTICLE_EVIDENCE_COUNT),
            False: max(len(alignments) / 2, 1),
        }
        return bytes(
            votes[i] >= min_votes[in_article]
            for i, in_article in enumerate(self.in_article)
        )


def _build_text(lines: Sequence[Line], shared_mask: bytes) -> str:
    content_indices = [
        i
        for i, line in enumerate(lines)
        if not line.is_furniture and not shared_mask[i]
    ]
    return "\n".join(
        lines[i].text for i in _select_article_lines(lines, content_indices)
    )


def _select_article_lines(
    lines: Sequence[Line], content_indices: list[int]
) -> list[int]:
    """Filter `content_indices` to the article's lines when the markup does not identify the article.

    The article is assumed to use one container type: that of the first prose after the headline, falling back to
    that of the container with the most text.
    """
    if not content_indices or lines[content_indices[0]].in_article:
        return content_indices
    container_sizes = Counter()
    for i in content_indices:
        container_sizes[lines[i].container, lines[i].last] += len(lines[i].text)
    (largest_container, end), max_size = container_sizes.most_common(1)[0]
    start = next(
        i
        for i in content_indices
        if (lines[i].container, lines[i].last) == (largest_container, end)
    )
    headline_idx = max(
        (i for i in content_indices if lines[i].is_headline and i <= start),
        default=len(lines),
    )
    after_headline = (lines[i] for i in content_indices if i > headline_idx)
    min_chars = max(_PROSE_CHARS, max_size / 4)
    prose = (
        line
        for line in after_headline
        if line.first <= headline_idx
        or container_sizes[line.container, line.last] >= min_chars
    )
    article_container = next((line.container for line in prose), largest_container)
    body = [
        lines[i] for i in content_indices if lines[i].container == article_container
    ]
    return [
        i
        for i in content_indices
        if i == headline_idx or body[0].first <= i <= body[-1].last
    ]


class _BlockBoundaries(NamedTuple):
    """Boundaries of overlapping range partitions.

    Block `i + 1` starts at key `starts[i]`. Both it and block `i` read the overlap from `lows[i]` to `highs[i]`.
    """

    starts: list[bytes]
    lows: list[bytes]
    highs: list[bytes]

    @classmethod
    def of(cls, keys_df: DataFrame, reach: int) -> _BlockBoundaries:
        """Sort only the keys into a bounded number of range partitions, and collect just the boundary keys."""
        spark = keys_df.sparkSession
        min_blocks = keys_df.count() // BLOCK_PAGES.get(spark) + 1
        n_blocks = min(
            max(min_blocks, 2 * spark.sparkContext.defaultParallelism), _MAX_BLOCKS
        )
        sorted_df = keys_df.repartitionByRange(n_blocks, "key").sortWithinPartitions(
            "key"
        )
        boundaries = sorted_df.mapInArrow(
            partial(_partition_boundary_keys, reach), "key binary, opens boolean"
        ).toArrow()
        boundaries = boundaries.sort_by(
            [("key", "ascending"), ("opens", "descending")]
        ).to_pydict()
        split_indices = [
            i for i, is_first in enumerate(boundaries["opens"]) if is_first and i
        ]
        padded_keys = (
            boundaries["key"][:1] * reach
            + boundaries["key"]
            + boundaries["key"][-1:] * reach
        )
        return cls(
            *(
                [padded_keys[i + offset] for i in split_indices]
                for offset in (reach, 0, 2 * reach - 1)
            )
        )

    def owner(self, key: bytes) -> int:
        return bisect_right(self.starts, key)

    def readers(self, key: bytes) -> range:
        return range(bisect_left(self.highs, key), bisect_right(self.lows, key) + 1)

    def arrange(self, assigned_df: DataFrame, *sort_cols: Column | str) -> DataFrame:
        return assigned_df.repartitionById(
            len(self.starts) + 1, "block"
        ).sortWithinPartitions("block", *sort_cols)


class _PageRange(NamedTuple):
    """A segment tree node covering a host's pages from key `first` to key `last`.

    `common` is a subsequence of line hashes shared by all of them. If it alone reaches a page's near-duplicate
    threshold, the search for differing pages prunes the whole range.
    """

    first: bytes
    last: bytes
    common: Sequence[int]
    halves: tuple[_PageRange, ...] = ()

    @classmethod
    def of(cls, pages: Sequence[dict]) -> _PageRange:
        if len(pages) == 1:
            return cls(
                pages[0]["key"],
                pages[0]["key"],
                array("Q", _Outline.unpack(pages[0]["outline"]).hashes),
            )
        left = cls.of(pages[: len(pages) // 2])
        right = cls.of(pages[len(pages) // 2 :])
        common = array(
            "Q", (left.common[i] for i in lcs_indices(left.common, right.common))
        )
        return cls(left.first, right.last, common, (left, right))

    def differing(
        self, key: bytes, outline: _Outline, step: int
    ) -> Iterator[tuple[bytes, list[int]]]:
        """Yield the key and alignment of pages after (`step` 1) or before (-1) `key`, nearest first.

        Near-duplicates are skipped.
        """
        if (self.last > key if step > 0 else self.first < key) and (
            alignments := outline.alignments([self.common])
        ):
            if not self.halves:
                yield self.first, alignments[0]
            for child in self.halves[::step]:
                yield from child.differing(key, outline, step)


def _partition_boundary_keys(
    reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    keys = (
        key for batch in batches for key in batch["key"].to_numpy(zero_copy_only=False)
    )
    if boundary_keys := [*islice(keys, reach), *deque(keys, reach)]:
        yield pa.record_batch(
            {"key": boundary_keys, "opens": [i == 0 for i in range(len(boundary_keys))]}
        )


def _map_partitions(
    rows: DataFrame,
    transform: Callable[[Iterator[dict]], Iterator[tuple]],
    fields: Schema,
) -> DataFrame:
    """Stream each partition through `transform`, slicing input batches by the size of their last column."""
    schema = arrow_schema(fields)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for chunk in batch_slices(batch.columns[-1])
            for row in batch[chunk].to_pylist()
        )
        return (
            pa.record_batch([*zip(*output_rows)], schema)
            for output_rows in batched(transform(input_rows), _ROWS_PER_BATCH)
        )

    return rows.mapInArrow(process_partition, to_ddl(fields))


def _get_host(page: dict) -> bytes:
    return page["key"].partition(b"\0")[0]


def _parse(pages: Iterator[dict]) -> Iterator[tuple]:
    compress = zstandard.ZstdCompressor().compress
    for page in pages:
        lines = extract_lines(page["html"])
        outline = _Outline.of(lines).pack()
        compressed_lines = compress(json.dumps(lines, ensure_ascii=False).encode())
        variant = xxhash.xxh3_128_digest(_get_host(page) + b"\0" + outline)
        yield variant, page["key"], outline, page["page_id"], page[
            "url"
        ], compressed_lines


def _deal(blocks: _BlockBoundaries, pages: Iterator[dict]) -> Iterator[tuple]:
    for page in filter(_get_host, pages):
        for block in blocks.readers(page["key"]):
            yield block, _get_host(page), block == blocks.owner(page["key"]), *map(
                page.get, _OUTLINE_FIELDS
            )


def _replicate_to_host_blocks(
    blocks: _BlockBoundaries, pages: Iterator[dict]
) -> Iterator[tuple]:
    for page in pages:
        host = _get_host(page)
        for block in range(blocks.owner(host + b"\0"), blocks.owner(host + b"\1") + 1):
            yield block, host, False, *map(page.get, _OUTLINE_FIELDS)


def _compare_adjacent_pages(reach: int, rows: Iterator[dict]) -> Iterator[tuple]:
    """Yield each page's diff result, plus its key and outline if near-duplicates left it with too few neighbours."""
    pages = (row | {"lines": _Outline.unpack(row["outline"])} for row in rows)
    for _, host_pages in groupby(pages, itemgetter("block", "host")):
        for page, neighbours in _with_neighbours(host_pages, reach):
            if page["is_own"]:
                alignments = page["lines"].alignments(
                    neighbour["lines"].hashes for neighbour in neighbours
                )
                needs_wider_search = len(neighbours) >= max(
                    reach, len(alignments) + 1
                ) and any(page["lines"].sizes)
                search_request = (
                    (page["key"], page["outline"])
                    if needs_wider_search
                    else (None, None)
                )
                yield page["variant"], len(alignments), page["lines"].shared(
                    alignments
                ), *search_request


def _find_differing_neighbours(reach: int, rows: Iterator[dict]) -> Iterator[tuple]:
    """Pair each replicated page with the nearest differing pages that the block owns for the same host.

    Within each block and host, owned pages must be sorted before replicated ones.
    """
    owned_group_key, owned_pages = None, []
    for (*group_key, is_own), pages in groupby(
        rows, itemgetter("block", "host", "is_own")
    ):
        if is_own:
            owned_group_key = group_key
            owned_pages = list(pages)
        elif group_key == owned_group_key:
            page_range = _PageRange.of(owned_pages)
            for page in pages:
                outline = _Outline.unpack(page["outline"])
                for step in (-1, 1):
                    for neighbour in islice(
                        page_range.differing(page["key"], outline, step), reach
                    ):
                        yield *map(page.get, _OUTLINE_FIELDS), *neighbour


def _compare_distant_pages(reach: int, pairs: Iterator[dict]) -> Iterator[tuple]:
    for (variant, key, outline), group in groupby(pairs, itemgetter(*_OUTLINE_FIELDS)):
        candidates = [(pair["other_key"], pair["places"]) for pair in group]
        insertion_idx = bisect_left(candidates, (key,))
        alignments = [
            indices
            for _, indices in candidates[
                max(insertion_idx - reach, 0) : insertion_idx + reach
            ]
        ]
        yield variant, len(alignments), _Outline.unpack(outline).shared(alignments)


def _extract_page_texts(pages: Iterator[dict]) -> Iterator[tuple]:
    decompress = zstandard.ZstdDecompressor().decompress
    for page in pages:
        lines = [Line(*line) for line in json.loads(decompress(page["lines"]))]
        shared_mask = page["shared"] or bytes(len(lines))
        yield page["page_id"], page["url"], _build_text(lines, shared_mask), page[
            "n_neighbours"
        ] or 0, sum(shared_mask)


def _with_neighbours(
    pages: Iterable[dict], reach: int
) -> Iterator[tuple[dict, list[dict]]]:
    window = deque([None] * (2 * reach + 1), 2 * reach + 1)
    for page in chain(pages, [None] * reach):
        window.append(page)
        if centre := window[reach]:
            yield centre, [other for other in window if other and other is not centre]
