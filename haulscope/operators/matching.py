"""FIFO matching: an as-of join in which each offer has a limited capacity.

FIFO allocation looks sequential, but it has a closed form. Sort a group's requests and offers by
day, and expand each offer into one slot (column ``seat``) per unit of capacity. A request takes the
slot after the previous request's or, if that is dated too early, the first eligible slot. Its slot
is therefore its queue position plus a running maximum of the offset (``lead``) each day requires.

Both sides are numbered by parallel range sorts. The running maximum uses one row per group and day,
so a window partition is bounded by the number of calendar days, however large the group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit

from haulscope.operators.expand import expand_range
from haulscope.operators.joins import attach
from haulscope.operators.ordering import add_row_numbers, running_total
from haulscope.session import run_concurrently
from haulscope.sources.scratch import materialize


def match_first_come(requests: DataFrame, offers: DataFrame) -> DataFrame:
    """Return each request with its matched ``offer_id`` and ``offer_day``, or nulls if unmatched.

    ``requests`` has ``request_id``, ``group`` and ``day``. ``offers`` has ``offer_id``, ``group``,
    ``day`` and a non-negative ``capacity``. Ids must be unique and all columns non-null. Requests
    are processed in order of day and id. Each is matched to its group's first offer, in order of
    day and id, that has remaining capacity and is dated on or after the request.
    """
    day_keys = ["group", "day"]
    ordered_requests, ordered_offers = run_concurrently(
        requests.sparkSession,
        lambda task: task(),
        [
            lambda: add_row_numbers(requests, [*day_keys, "request_id"]),
            lambda: running_total(offers, [*day_keys, "offer_id"], "capacity"),
        ],
    )
    last_slot = col("running_total")
    first_slot = last_slot - col("capacity") + 1
    daily_starts = (
        ordered_requests.rows.select(*day_keys, "position")
        .unionByName(
            ordered_offers.rows.select(*day_keys, first_slot.alias("seat")),
            allowMissingColumns=True,
        )
        .groupBy(*day_keys)
        .agg(F.min("position").alias("position"), F.min("seat").alias("seat"))
    )
    group_window = Window.partitionBy("group")
    first_eligible_slot = F.min("seat").over(group_window.orderBy(desc("day")))
    offsets = (
        daily_starts.withColumn(
            "seat", coalesce(first_eligible_slot, lit(ordered_offers.total + 1))
        )
        .withColumn(
            "lead",
            F.max(col("seat") - col("position")).over(group_window.orderBy("day")),
        )
        .filter("position IS NOT NULL")
    )

    requests_with_offset = attach(
        ordered_requests.rows, materialize(offsets.select(*day_keys, "lead")), day_keys
    )
    slots = expand_range(ordered_offers.rows, first_slot, last_slot, "seat").select(
        "group", "seat", "offer_id", col("day").alias("offer_day")
    )
    return (
        requests_with_offset.withColumn("seat", col("position") + col("lead"))
        .join(slots, ["group", "seat"], "left")
        .select(*requests.columns, "offer_id", "offer_day")
    )
