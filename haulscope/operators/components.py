"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    min_by,
    when,
)

from haulscope.functions.chance import ticket
from haulscope.operators.joins import attach
from haulscope.sources.scratch import materialize


def compute_anchors(
    memberships: DataFrame, member_col: str, token_col: str
) -> DataFrame:
    """Return each token's minimum member as ``anchor``, and ``shared`` if it has other members."""
    min_member = F.min(member_col)
    max_member = F.max(member_col)
    return memberships.groupBy(token_col).agg(
        min_member.alias("anchor"), (min_member < max_member).alias("shared")
    )


def build_anchor_edges(
    memberships: DataFrame,
    materialized_anchors: DataFrame,
    member_col: str,
    token_col: str,
) -> DataFrame:
    """Link members that share a token to its anchor, with one edge per member instead of per pair."""
    return attach(memberships, materialized_anchors.filter("shared"), token_col).select(
        member_col, "anchor"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node with an edge to another node.

    ``edges`` has two bigint columns. The component id is the id of an arbitrary node in it.

    Each iteration maps every node to the highest-priority node among itself and its neighbours.
    With random priorities the graph shrinks by a constant factor on average, so a chain of any
    length takes a logarithmic number of iterations, each smaller than the last. High-degree nodes
    are pre-aggregated before the shuffle when choosing targets, and salted when relabelling.
    """
    mappings: list[DataFrame] = []
    edges = _deduplicate_edges(edges)
    while not edges.isEmpty():
        mapping = materialize(_choose_targets(edges, len(mappings)))
        mappings.append(mapping)
        relabelled = edges
        for endpoint in edges.columns:
            relabelled = attach(
                relabelled,
                mapping.toDF(endpoint, f"{endpoint}_target"),
                endpoint,
                like=edges,
            )
        edges = _deduplicate_edges(relabelled.drop(*edges.columns))
    if not mappings:
        return edges.toDF("node", "component")

    components = mappings.pop().toDF("node", "component")
    for mapping in reversed(mappings):
        joined = attach(
            mapping, components.toDF("target", "component"), "target", "left"
        )
        components = joined.select(
            "node", coalesce("component", "target").alias("component")
        )
    return materialize(components)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop duplicate undirected edges and self-loops, and materialize the result."""
    endpoints = edges.columns
    normalized = edges.select(
        least(*endpoints).alias("low"), greatest(*endpoints).alias("high")
    )
    return materialize(normalized.filter("low < high").distinct())


def _choose_targets(edges: DataFrame, iteration: int) -> DataFrame:
    low_is_target = _node_priority("low", iteration) < _node_priority("high", iteration)
    candidates = edges.select(
        when(low_is_target, col("low")).otherwise(col("high")).alias("target"),
        explode(array("low", "high")).alias("node"),
    )
    return candidates.groupBy("node").agg(
        min_by("target", _node_priority("target", iteration)).alias("target")
    )


def _node_priority(node_col: str, iteration: int) -> Column:
    """Return a node's priority (lowest first): its id in the first iteration, then a random rank.

    Using the id collapses the star around each anchor. Random ranks are reused for two iterations:
    a hub takes the best rank among its neighbours in the first, and so absorbs them in the second.
    """
    return (
        col(node_col)
        if iteration == 0
        else ticket(node_col, (iteration + 1) // 2, "contraction")
    )
