"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wickline import runtime
from wickline.functions.columns import summarise
from wickline.llm.hot_keys import join_summary


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (`a`, `b`), map each non-root `node` to its `root`, the smallest node in its component.

    The steps preserve connectivity and flatten each component into a star, in a number of iterations that is
    logarithmic in its diameter. The result of each iteration is materialized to a table.
    """
    edges = input_edges.where("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    while True:
        edges = runtime.materialize_to_table(edges.distinct())
        symmetric_edges = edges.selectExpr(
            "stack(2, node, root, root, node) AS (root, other)"
        )
        neighbour_aggs = {
            "n_lower": "count_if(other < root)",
            "low": "least(root, min(other))",
        }
        neighbour_stats = summarise(
            symmetric_edges, ["root"], n="count(*)", **neighbour_aggs
        )
        neighbour_stats = runtime.checkpoint_with_metrics(
            neighbour_stats, unsettled="count_if(n_lower > 0 AND n > 1)"
        )
        if not neighbour_stats.figures["unsettled"]:
            return edges

        # Large-star: connect each node's larger neighbours to the minimum of the node and its neighbours.
        large_star_edges = join_summary(
            edges, neighbour_stats, "root", "node"
        ).selectExpr("node", "low AS root")
        # Small-star: connect each node and its smaller neighbours to the smallest of them.
        min_roots = runtime.checkpoint_with_metrics(
            summarise(large_star_edges, ["node"], n="count(*)", low="min(root)")
        )
        edges_with_min = join_summary(large_star_edges, min_roots, "node", "root")
        edges = edges_with_min.selectExpr(
            "IF(root = low, node, root) AS node", "low AS root"
        )
