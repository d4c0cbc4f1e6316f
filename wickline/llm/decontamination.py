"""Detect and drop training documents that overlap with a benchmark."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wickline import runtime
from wickline.functions.columns import quote_identifiers, summarise
from wickline.llm.positional_index import PositionalIndex

WINDOW_WORDS = 10

_WORDS_COVERED_SQL = """aggregate(
    spans,
    named_struct('n', 0L, 'reach', 0L),
    (so_far, span) -> named_struct(
        'n', so_far.n + greatest(0, span.end - greatest(span.start, so_far.reach)),
        'reach', greatest(span.end, so_far.reach))).n"""


def measure_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Measure each indexed row's overlap with `benchmark` (`item_id`, `text`); see `PositionalIndex.search`.

    Returns `doc_id`, `n_words`, the matched word `spans`, the number of words they cover (`n_hit`), the distinct
    `item_ids` as sorted strings, and `contaminated`. An item without words matches nothing. An item with a null id
    counts towards `n_hit` but is omitted from `item_ids`.
    """
    matches = index.search(benchmark, window, slop)
    matches_by_doc = summarise(
        matches,
        ["segment", "slot"],
        spans="sort_array(collect_set(struct(start, end)))",
        item_ids="sort_array(collect_set(item_id))",
    )
    all_docs = index.documents().join(matches_by_doc, ["segment", "slot"], "left")
    return all_docs.selectExpr(
        "doc_id",
        "n_words",
        f"nvl({_WORDS_COVERED_SQL}, 0) AS n_hit",
        "nvl(spans, array()) AS spans",
        "nvl(item_ids, array()) AS item_ids",
        "spans IS NOT NULL AS contaminated",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop rows that match a benchmark window, and all rows with the same `doc_id`. Null ids are treated as equal."""
    matches = PositionalIndex.build(docs).search(benchmark, window, slop)
    matched_ids = runtime.checkpoint_with_metrics(
        matches.select("doc_id").distinct(), n_unnamed="count_if(doc_id IS NULL)"
    )
    candidates = (
        docs.dropna(subset="doc_id") if matched_ids.figures["n_unnamed"] else docs
    )
    return runtime.size_aware_join(
        candidates, matched_ids, ["doc_id"], "left_anti"
    ).selectExpr(*quote_identifiers(docs.columns))
