"""Near-duplicate clustering using an inverted-index join on MinHash signature coordinates.

1. Deduplicate documents with identical shingle sets, keeping the one with the smallest ID.
2. Index each remaining document by its keys: the coordinate-value pairs of its signature.
3. Apply prefix filtering. With keys sorted by ascending frequency, two documents that meet the match threshold
   must share a prefix key. Most documents have only unique keys in their prefix and need no further work.
4. Pick the document with the highest total shared-key frequency as the leader of each posting list, and partition
   documents by their top-ranked leader into chunks of bounded size. Within each chunk, count signature collisions
   and verify pairs that meet the threshold against their full shingle sets.
5. Compare pairs across chunks in two passes. First, each leader probes the chunks that its posting lists span,
   which connects even a very large group of near duplicates in linear time. Then each document that is not yet
   connected to one of its leaders also probes those chunks. Every unconnected pair in a posting list includes
   such a document, so no edges are missed and posting lists are never truncated.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, struct

from wickline import runtime
from wickline.functions.columns import extend, quote_identifiers, summarise
from wickline.llm import minhash
from wickline.llm.batches import with_struct_fields, make_batch_udf, text_or_empty
from wickline.llm.components import connected_components
from wickline.llm.hot_keys import join_tiled, join_salted, join_summary
from wickline.llm.minhash import SimilarityConfig

CHUNK_BYTES = runtime.Limit("spark.wickline.llm.chunkBytes", 8 << 20)

# Fixed overhead added to each document's text size, which limits the number of short documents in a chunk.
_DOCUMENT_BYTES = 16 << 10

_SKETCH_FIELDS = {
    "n_shingles": "bigint",
    "fingerprint": "binary",
    "signature": "array<bigint>",
}


def find_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (the smallest ID in its connected component) and `kept`.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with no words matches nothing. Rows with the
    same ID belong to the same component; a row with a null ID has no component and is kept.
    """
    docs = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    sketch_udf = make_batch_udf(partial(minhash.sketch, config), _SKETCH_FIELDS)
    sketches = with_struct_fields(docs, sketch_udf("text")).drop("text")
    sketches = runtime.checkpoint(
        sketches.withColumn("row", monotonically_increasing_id())
    )
    is_eligible = "doc_id IS NOT NULL AND n_shingles > 0"
    eligible = _with_canonical_doc(sketches.where(is_eligible))

    prefixes = _find_prefix_candidates(eligible.where("row = original.row"), config)
    roots = _cluster_candidates(
        runtime.checkpoint(
            runtime.size_aware_join(docs, prefixes, ["doc_id"], "inner")
        ),
        config,
    )

    clustered = _with_root(eligible, roots, "original.doc_id", "component_id")
    ineligible = sketches.where(f"NOT ({is_eligible})").selectExpr(
        "doc_id", "n_shingles", "doc_id AS component_id"
    )
    return extend(
        clustered.select(*ineligible.columns).union(ineligible),
        kept="doc_id <=> component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of `docs` that `find_duplicate_groups` marks as kept, with one row per non-null `doc_id`."""
    doc_status = summarise(
        find_duplicate_groups(docs, config),
        ["doc_id"],
        kept="every(kept)",
        n="count(*)",
    ).dropna()
    affected_ids = runtime.checkpoint_with_metrics(
        doc_status.where("NOT kept OR n > 1"), n_repeated="count_if(kept)"
    )
    deduplicated = runtime.size_aware_join(docs, affected_ids, ["doc_id"], "left_anti")
    if affected_ids.figures["n_repeated"]:
        repeated = runtime.size_aware_join(
            docs,
            affected_ids._replace(rows=affected_ids.rows.where("kept")),
            ["doc_id"],
            "semi",
        )
        packed = repeated.select("doc_id", struct("*").alias("whole"))
        deduplicated = deduplicated.union(
            summarise(packed, ["doc_id"], whole="min_by(whole, to_json(whole))").select(
                "whole.*"
            )
        )
    return deduplicated.selectExpr(*quote_identifiers(docs.columns))


def _with_canonical_doc(sketches: DataFrame) -> DataFrame:
    """Add `original`: the smallest (`doc_id`, `row`) with the same shingle set, grouping only by fingerprint."""
    by_fingerprint = summarise(
        sketches, ["fingerprint"], n="count(*)", original="min(struct(doc_id, row))"
    )
    duplicates = runtime.checkpoint_with_metrics(by_fingerprint.where("n > 1"))
    joined = join_summary(sketches, duplicates, "fingerprint", "row", "left")
    return extend(joined, original="nvl(original, struct(doc_id, row))").drop("n")


def _find_prefix_candidates(
    canonical_docs: DataFrame, config: SimilarityConfig
) -> runtime.MeasuredCheckpoint:
    """Return documents with enough shared keys to meet the match threshold, each with its shared `prefix` keys."""
    postings = canonical_docs.selectExpr("doc_id", "explode(signature) AS key")
    shared_keys = runtime.checkpoint(
        summarise(postings, ["key"], n="count(*)").where("n > 1")
    )
    keys_by_doc = summarise(
        join_salted(postings, shared_keys, "key", "doc_id"),
        ["doc_id"],
        keys="sort_array(collect_list(struct(n, key))).key",
        typicality="sum(n)",
    )
    prefix_expr = f"slice(keys, 1, size(keys) - {config.min_collisions - 1}) AS prefix"
    candidates = keys_by_doc.where(f"size(keys) >= {config.min_collisions}")
    return runtime.checkpoint_with_metrics(
        candidates.selectExpr("doc_id", prefix_expr, "typicality")
    )


def _cluster_candidates(
    candidates: DataFrame, config: SimilarityConfig
) -> runtime.MeasuredCheckpoint:
    """Return the component `root` of each candidate `node` that is connected to a smaller ID."""
    assignments = _deal(candidates)
    indexed_docs = assignments.where("is_home").select("doc_id", "chunk")

    leaders = assignments.selectExpr(
        "chunk", "leader AS doc_id", "leader_weight AS weight"
    ).distinct()
    edges = _find_component_edges(
        extend(candidates, component="doc_id"),
        extend(indexed_docs, probes="true"),
        leaders,
        config,
    )
    initial_roots = runtime.checkpoint_with_metrics(connected_components(edges))

    assignments = _with_root(assignments, initial_roots, "doc_id", "component")
    assignments = _with_root(assignments, initial_roots, "leader", "leader_component")
    leader_chunks = summarise(
        assignments.withColumnRenamed("chunk", "host"),
        ["leader", "host"],
        sole_component="IF(min(component) = max(component), min(component), NULL)",
        follows_leader="any(component = leader_component)",
    )
    unmatched = join_tiled(
        assignments.where("component != leader_component"), leader_chunks, "leader"
    )
    # When both sides would probe each other, probe only from the lower chunk ID.
    unmatched = unmatched.where(
        "host != chunk AND NOT component <=> sole_component AND (follows_leader OR host > chunk)"
    )
    unmatched = runtime.checkpoint_with_metrics(
        unmatched.selectExpr("host AS chunk", "doc_id", "weight").distinct()
    )
    if not unmatched.size_bytes:
        return initial_roots
    candidates = _with_root(candidates, initial_roots, "doc_id", "component")
    edges = _find_component_edges(
        candidates, extend(indexed_docs, probes="false"), unmatched.rows, config
    )
    return runtime.checkpoint_with_metrics(
        connected_components(edges.union(initial_roots.rows.select("node", "root")))
    )


def _deal(candidates: DataFrame) -> DataFrame:
    """Assign each document to a `chunk`, returning one row per `leader` of its shared posting lists."""
    weight_expr = f"bigint(octet_length(text)) + {_DOCUMENT_BYTES} AS weight"
    postings = candidates.selectExpr(
        "doc_id", "typicality", weight_expr, "explode(prefix) AS key"
    )
    key_stats = summarise(
        postings,
        ["key"],
        n="count(*)",
        leader="max(struct(typicality, doc_id, weight))",
    )
    shared_postings = join_summary(
        postings,
        runtime.checkpoint_with_metrics(key_stats.where("n > 1")),
        "key",
        "doc_id",
    )
    doc_leaders = runtime.checkpoint(
        summarise(
            shared_postings,
            ["doc_id"],
            weight="max(weight)",
            home="max(leader).doc_id",
            leaders="collect_set(leader)",
        )
    )
    chunk_counts = runtime.checkpoint_with_metrics(
        summarise(
            doc_leaders, ["home"], n="count(*)", pieces=_chunk_count_expr(doc_leaders)
        )
    )
    chunk_expr = "xxhash64(home, pmod(xxhash64(doc_id), pieces)) AS chunk"
    assignments = join_summary(doc_leaders, chunk_counts, "home", "doc_id").selectExpr(
        "*", chunk_expr, "explode(leaders) AS chief"
    )
    leader_exprs = (
        "chief.doc_id AS leader",
        "chief.weight AS leader_weight",
        "chief.doc_id = home AS is_home",
    )
    return runtime.checkpoint(
        assignments.selectExpr("doc_id", "weight", "chunk", *leader_exprs)
    )


def _chunk_count_expr(df: DataFrame) -> str:
    return f"sum(weight) div {CHUNK_BYTES.get(df.sparkSession)} + 1"


def _find_component_edges(
    candidates: DataFrame,
    indexed_docs: DataFrame,
    probe_docs: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Return edges (`a`, `b`) between components in the probed chunks, splitting large probe sets into batches."""
    probed_chunks = runtime.checkpoint_with_metrics(
        summarise(
            probe_docs, ["chunk"], n="count(*)", sittings=_chunk_count_expr(probe_docs)
        )
    )
    probe_side = join_summary(probe_docs, probed_chunks, "chunk", "doc_id").selectExpr(
        "doc_id",
        "chunk",
        "pmod(xxhash64(doc_id, chunk), sittings) AS sitting",
        "false AS resides",
        "true AS probes",
    )
    build_side = join_summary(
        indexed_docs, probed_chunks, "chunk", "doc_id"
    ).selectExpr(
        "doc_id",
        "chunk",
        "explode(sequence(0, sittings - 1)) AS sitting",
        "true AS resides",
        "probes",
    )

    def find_edges(batch: pa.Table) -> pa.Table:
        edges = pa.array(
            minhash.find_chunk_edges(config, batch),
            pa.struct({"a": pa.int64(), "b": pa.int64()}),
        )
        return pa.Table.from_struct_array(edges)

    role_aggs = {"resides": "any(resides)", "probes": "any(probes)"}
    assignments = runtime.checkpoint_with_metrics(
        summarise(
            build_side.unionByName(probe_side),
            ["doc_id", "chunk", "sitting"],
            **role_aggs,
        )
    )
    batched_docs = runtime.size_aware_join(
        candidates.drop("typicality"), assignments, ["doc_id"], "inner"
    )
    return batched_docs.groupBy("chunk", "sitting").applyInArrow(
        find_edges, "a bigint, b bigint"
    )


def _with_root(
    df: DataFrame, roots: runtime.MeasuredCheckpoint, node_expr: str, output_col: str
) -> DataFrame:
    """Add `output_col`: the component root of the document ID given by `node_expr`, defaulting to that ID."""
    salt_cols = [] if node_expr == "doc_id" else ["doc_id"]
    joined = runtime.size_aware_join(
        extend(df, node=node_expr), roots, ["node"], "left", salt_cols
    )
    return extend(joined, **{output_col: "nvl(root, node)"}).drop("node", "root")
