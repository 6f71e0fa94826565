"""Chain traversal and connected components in a logarithmic number of joins.

Each iteration is materialized to shared storage, so query plans stay small and losing an executor only
requires recomputing one iteration.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwatch.operators.joins import salted_join
from stallwatch.operators.running import get_max_slice_rows
from stallwatch.scratch import materialize, materialize_and_count


def find_terminal_nodes(links: DataFrame) -> DataFrame:
    """Follow acyclic ``(node, next)`` links to the end and return ``(node, last, steps)`` for each linked node.

    Uses pointer jumping: each iteration doubles the distance covered. Nodes leave the active set once their
    terminal node is found.
    """
    initial = links.select(
        "node",
        F.col("next").alias("last"),
        F.lit(1).cast("bigint").alias("steps"),
        F.lit(False).alias("arrived"),
    )
    active, active_count = materialize_and_count(initial)
    resolved = active.limit(0)
    while active_count:
        successors = active.unionByName(resolved).toDF(
            "last", "further", "more_steps", "ends"
        )
        updated = _join_nodes(active, active_count, successors, "node").select(
            "node",
            F.coalesce("further", "last").alias("last"),
            (F.col("steps") + F.zeroifnull("more_steps")).alias("steps"),
            F.coalesce("ends", F.lit(True)).alias("arrived"),
        )
        updated, active_count = materialize_and_count(updated, ~F.col("arrived"))
        active = updated.filter(~F.col("arrived"))
        resolved = resolved.unionByName(updated.filter("arrived"))
    return resolved.drop("arrived")


def find_reachable_nodes(nodes: DataFrame) -> DataFrame:
    """Return the ``reached`` nodes and all nodes reachable from them, given acyclic ``(node, next, reached)`` rows.

    Each iteration marks the successors of the reached nodes, then doubles every link's length by pointer jumping.
    """
    is_pending = F.col("reached") & F.col("next").isNotNull()
    nodes, pending_count = materialize_and_count(
        nodes.select("node", "next", "reached"), is_pending
    )
    while pending_count:
        targets = (
            nodes.filter(is_pending)
            .select(F.col("next").alias("node"), F.lit(True).alias("hit"))
            .distinct()
        )
        linked = nodes.dropna(subset="next")
        linked = linked.join(
            linked.select("node", "next").toDF("next", "further"), "next", "left"
        )
        two_hop_links = linked.unionByName(
            nodes.filter(F.col("next").isNull()), allowMissingColumns=True
        )
        marked = two_hop_links.join(targets, "node", "left").select(
            "node",
            F.col("further").alias("next"),
            F.coalesce("hit", "reached").alias("reached"),
        )
        nodes, pending_count = materialize_and_count(marked, is_pending)
    return nodes.filter("reached").select("node")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for a graph of ``(a, b)`` edges, labeling each component by its smallest node.

    The smallest node itself has no output row. Each iteration links every node to its smallest neighbor, if that
    is smaller than the node, and contracts the resulting trees to their roots. This at least halves the graph
    every two iterations.
    """
    edges, edge_count = materialize_and_count(_canonicalize_edges(edges))
    root_mappings = [edges.toDF("node", "next").limit(0)]
    while edge_count:
        parents = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("next"))
        roots = materialize(
            find_terminal_nodes(parents).select("node", F.col("last").alias("next"))
        )
        root_mappings.append(roots)
        for endpoint, other_endpoint in ("ab", "ba"):
            edges = _join_nodes(
                edges,
                edge_count,
                roots.toDF(endpoint, f"root_{endpoint}"),
                other_endpoint,
            )
        contracted = edges.withColumns(
            {endpoint: F.coalesce(f"root_{endpoint}", endpoint) for endpoint in "ab"}
        )
        edges, edge_count = materialize_and_count(_canonicalize_edges(contracted))
    return find_terminal_nodes(reduce(DataFrame.unionByName, root_mappings)).select(
        "node", F.col("last").alias("component")
    )


def _join_nodes(
    df: DataFrame, row_count: int, nodes: DataFrame, salt_by: str
) -> DataFrame:
    """Left-join ``nodes`` on its first column.

    A high-degree node can skew the join, so it is salted when ``row_count`` exceeds the per-task row limit.
    """
    keys = nodes.columns[:1]
    return (
        salted_join(df, nodes, keys, salt_by)
        if row_count > get_max_slice_rows(df)
        else df.join(nodes, keys, "left")
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge so that ``a > b``, and deduplicate."""
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct()
