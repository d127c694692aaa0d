"""Reachability in linked lists of any length, using pointer doubling (Wyllie, 1979)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from haulscope.sources.scratch import materialize


def find_reachable_nodes(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` that is in ``start_nodes`` or reachable from one of them.

    ``edges`` maps each ``node`` to one ``next``; a chain ends when ``next`` is not itself a node.
    Each iteration doubles the pointer distance, so a chain of n nodes takes about log2(n) iterations.
    """
    visited = frontier = materialize(
        edges.select("node").join(start_nodes, "node", "left_semi")
    )
    pointers = edges.join(edges.selectExpr("node AS next"), "next", "left_semi")
    while not frontier.isEmpty():
        pointers = materialize(pointers)
        successors = (
            pointers.join(visited, "node", "left_semi")
            .selectExpr("next AS node")
            .distinct()
        )
        frontier = materialize(successors.join(visited, "node", "left_anti"))
        visited = visited.union(frontier)
        next_hops = pointers.selectExpr("node AS next", "next AS beyond")
        pointers = pointers.join(next_hops, "next").selectExpr("node", "beyond AS next")
    return visited
