"""Small example inputs for each job, with hand-computed expected results."""

from __future__ import annotations

from collections.abc import Callable

from tests.support import records

# Warehouses 1 and 2 are in the same country. Warehouse 9 does not exist.
WAREHOUSE_ROWS = records(
    "warehouse_type country region capacity_sqft",
    ("hub", "DE", "Europe", 100),
    ("regional", "DE", "Europe", 50),
    ("hub", "US", "Americas", 301),
)


class Example:
    """Input tables and expected output for a job.

    Row IDs start at 1, and omitted required columns get default values.
    """

    def __init__(self, job: Callable, **tables: list[dict]):
        self.job = job
        self.tables = {"warehouses": WAREHOUSE_ROWS} | tables
        self.expected: tuple[tuple, ...] = ()
        self.is_sorted = False

    def gives(self, *expected_rows: tuple, in_order: bool = False) -> Example:
        """Set the expected rows, with dates and timestamps as strings and decimals as floats."""
        self.expected, self.is_sorted = expected_rows, in_order
        return self


def jan(day: int) -> str:
    return f"2024-01-{day:02d}"


def make_delivered_shipment(origin=1, dest=2, leaves=1, arrives=2, **overrides) -> dict:
    """Build a row for a shipment delivered in January 2024."""
    return {
        "origin_warehouse_id": origin,
        "dest_warehouse_id": dest,
        "shipment_date": jan(leaves),
        "actual_delivery": jan(arrives),
        "shipment_status": "delivered",
        "carrier": "A",
    } | overrides


def make_order_shipment_links(*pairs: tuple[int, int]) -> list[dict]:
    return records("order_id shipment_id", *pairs)


def column(name: str, *values) -> list[dict]:
    return [{name: value} for value in values]
