from haulscope import jobs
from tests.examples import Example, column, jan, make_order_shipment_links
from tests.support import records

MAY = "2024-05-01 00:00:00"
JUNE = "2024-06-01 00:00:00"


def make_shipment_values(carrier: str | None) -> tuple:
    """Return a shipment's column values, excluding shipment_id."""
    return 1, None, jan(1), carrier, *[None] * 7


EXAMPLES = [
    Example(
        jobs.recompute_stock_status,
        inventory=records(
            "quantity_on_hand reorder_level stock_status",
            *[(0, None, None), (4, 5, "low_stock"), (5, 5, "In_stock")],
            *[(1, None, "x"), (None, 5, "x")],
        ),
    ).gives(
        (1, None, "out_of_stock", True),
        (2, "low_stock", "low_stock", False),
        (3, "In_stock", "in_stock", True),
        (4, "x", None, False),
        (5, "x", None, False),
    ),
    Example(
        jobs.fill_product_attributes,
        products=records(
            "product_category weight_kg unit_cost fragile_flag",
            *[
                ("a", 2, 3, True),
                ("a", 8, -1, False),
                ("a", 0, None, None),
                ("a", None, 0, None),
            ],
            ("A", None, None, None),
        ),
    ).gives((3, 0.0, 3.0, False), (4, 4.0, 0.0, False), (5, None, None, None)),
    # The three orders map to indexes 0, 1 and 3 of the four unlinked shipments.
    Example(
        jobs.link_orders_to_shipments,
        customer_orders=records(
            "order_date order_status",
            *[(jan(9), "shipped"), (jan(2), "delivered"), (jan(2), "shipped")],
            *[(jan(1), "shipped"), (jan(1), "cancelled")],
        ),
        shipments=column("shipment_date", jan(5), jan(4), jan(4), jan(2), jan(1)),
        order_shipments=make_order_shipment_links((4, 9), (9, 5)),
    ).gives(
        (2, 4, jan(2), jan(2), jan(2)),
        (3, 2, jan(2), jan(4), jan(3)),
        (1, 1, jan(9), jan(5), jan(7)),
    ),
    Example(
        jobs.shipment_version_history,
        shipments=column("carrier", "A", "B"),
        shipment_corrections=records(
            "correction_id shipment_id changed_at carrier",
            *[
                (1, 1, JUNE, None),
                (1, 1, JUNE, None),
                (3, 1, MAY, "A"),
                (2, 1, MAY, "lost"),
            ],
            (4, 9, MAY, "C"),
        ),
    ).gives(
        (1, 1, None, None, MAY, False, *make_shipment_values("A")),
        (1, 2, 3, MAY, JUNE, False, *make_shipment_values("A")),
        (1, 3, 1, JUNE, None, True, *make_shipment_values(None)),
        (2, 1, None, None, None, True, *make_shipment_values("B")),
        (9, 1, 4, MAY, None, True, *make_shipment_values("C")),
    ),
]
