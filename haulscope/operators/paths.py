"""Shortest paths and earliest arrivals, computed by iterating joins until convergence."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from haulscope.operators.latest import first_per_key
from haulscope.operators.summaries import union_all
from haulscope.sources.scratch import materialize


def find_shortest_routes(edges: DataFrame) -> DataFrame:
    """Return the minimum ``cost`` from each ``start`` to each other ``end``, with the fewest ``legs``.

    ``edges`` has one row per ``start`` and ``end`` with an exact, non-negative ``cost``. Each
    iteration self-joins the best routes, which doubles the maximum number of legs. The loop stops
    once no best route reaches that maximum, since longer routes cannot improve the result.
    """
    routes = edges.select("start", "end", "cost", lit(1).alias("legs"))
    leg_limit = max_legs = 1
    while max_legs == leg_limit:
        next_routes = routes.toDF("via", "onward_end", "onward_cost", "onward_legs")
        extended = routes.join(next_routes, col("end") == col("via")).select(
            "start",
            col("onward_end").alias("end"),
            (col("cost") + col("onward_cost")).alias("cost"),
            (col("legs") + col("onward_legs")).alias("legs"),
        )
        candidates = routes.unionByName(extended.filter(col("start") != col("end")))
        routes = materialize(
            first_per_key(candidates, ["start", "end"], ["cost", "legs"])
        )
        (max_legs,) = routes.agg(F.max("legs")).first()
        leg_limit *= 2
    return routes


def find_earliest_arrivals(origins: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the earliest arrival of each ``subject`` at each ``place``, as column ``since``.

    Args:
        origins: ``subject``, ``place`` and ``since``: each subject's start location and time.
        trips: ``subject``, ``place``, ``leaves``, ``next_place`` and ``arrives``. A subject can take
            a trip if it has reached ``place`` by ``leaves``. ``arrives`` must not precede ``leaves``.

    Trips are first reduced to the fastest per subject, day and lane, which bounds the row count of
    hot subjects. Each iteration expands only the arrivals that just improved. Whenever half of the
    remaining subjects have converged, their trips are pruned from the materialized table.
    """
    arrival_cols = ["subject", "place", "since"]
    trips = trips.groupBy("subject", "place", "leaves", "next_place").agg(
        F.min("arrives").alias("arrives")
    )
    state = frontier = origins.select(*arrival_cols)
    frontiers, n_materialized = [frontier], math.inf
    while n_active := (
        active_subjects := frontier.select("subject").distinct()
    ).count():
        if 2 * n_active <= n_materialized:
            trips = materialize(trips.join(active_subjects, "subject", "semi"))
            n_materialized = n_active
        candidate_arrivals = (
            trips.join(frontier, ["subject", "place"])
            .filter(col("since") <= col("leaves"))
            .select(
                "subject",
                col("next_place").alias("place"),
                col("arrives").alias("since"),
            )
        )
        known_arrivals = state.join(active_subjects, "subject", "left_semi").select(
            *arrival_cols, col("since").alias("known_since")
        )
        merged = (
            known_arrivals.unionByName(candidate_arrivals, allowMissingColumns=True)
            .groupBy("subject", "place")
            .agg(
                F.min("since").alias("since"),
                (~F.min("since").eqNullSafe(F.min("known_since"))).alias("is_new"),
            )
        )
        state = materialize(merged)
        frontier = state.filter("is_new").select(*arrival_cols)
        frontiers.append(frontier)
    return (
        union_all(frontiers)
        .groupBy("subject", "place")
        .agg(F.min("since").alias("since"))
    )
