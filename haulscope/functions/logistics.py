"""Business definitions that must stay consistent across jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

from haulscope.functions.dates import text_date, text_time


def actual_date() -> Column:
    """Return a shipment's actual delivery date; null if missing or unparseable."""
    return text_date("actual_delivery")


def event_time() -> Column:
    """Return a scan event's timestamp; null if missing or unparseable."""
    return text_time("event_timestamp")


def is_delivered() -> Column:
    return col("shipment_status") == "delivered"


def is_delay() -> Column:
    """Return whether a scan has a delay reason other than ``none``; null if the reason is null."""
    return col("delay_reason") != "none"


def is_failure() -> Column:
    return col("event_type") == "failed"


def is_terminal_event() -> Column:
    """Return whether a scan is a terminal event (delivered or failed) for its shipment."""
    return col("event_type").isin("delivered", "failed")


def is_damaged() -> Column:
    return col("condition_on_arrival") == "damaged"


def is_claimable() -> Column:
    """Return whether a line item was damaged or missing on arrival."""
    return col("condition_on_arrival").isin("damaged", "missing")


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return condition.eqNullSafe(True)
