from haulscope import jobs
from tests.examples import (
    Example,
    column,
    jan,
    make_order_shipment_links,
    make_delivered_shipment,
)
from tests.support import records

EXAMPLES = [
    Example(
        jobs.order_shipment_groups,
        order_shipments=make_order_shipment_links(
            (5, 1), (3, 1), (3, 2), (3, 2), (8, 2), (1, 3), (1, 5)
        ),
    ).gives((1, 1, 1, 2), (3, 3, 3, 2), (5, 3, 3, 2), (8, 3, 3, 2)),
    # The names and addresses are synthetic test data.
    Example(
        jobs.duplicate_customer_clusters,
        customers=records(
            "customer_name city email",
            ("Ann", None, "a@example.org"),
            ("Bo", "Ulm", " A@EXAMPLE.org "),
            ("Bo", "Ulm", "n/a"),
            ("Ann", None, "n/a"),
            ("bo", "Ulm", None),
        ),
        customer_orders=column("customer_id", 1, 3, 4),
    ).gives((1, 1, 3, 2), (2, 1, 3, 2), (3, 1, 3, 2)),
    Example(
        jobs.fastest_warehouse_routes,
        shipments=[
            make_delivered_shipment(1, 2, arrives=2),
            make_delivered_shipment(1, 2, arrives=3),
            make_delivered_shipment(2, 3, arrives=1),
            make_delivered_shipment(1, 3, arrives=9),
            make_delivered_shipment(3, 1, arrives=5),
            make_delivered_shipment(2, 1, arrives=5),
            make_delivered_shipment(3, 2, shipment_status="failed"),
            make_delivered_shipment(3, 9),
        ],
    ).gives(
        (1, 2, 1.5, 1, 1.5),
        (1, 3, 1.5, 2, 8.0),
        (2, 1, 4.0, 1, 4.0),
        (2, 3, 0.0, 1, 0.0),
        (3, 1, 4.0, 1, 4.0),
        (3, 2, 5.5, 2, None),
    ),
    # Shipment 3 leaves warehouse 2 the day before the damaged product arrives there.
    Example(
        jobs.damaged_product_trace,
        products=[{}] * 2,
        shipments=[
            make_delivered_shipment(2, 9, 5, 7),
            make_delivered_shipment(1, 2, 3, 5),
            make_delivered_shipment(2, 3, 4, 6),
            make_delivered_shipment(9, 3, 8, 9),
        ],
        shipment_items=records(
            "shipment_id product_id condition_on_arrival",
            *[
                (1, 1, "damaged"),
                (2, 1, "damaged"),
                (3, 1, None),
                (4, 2, None),
                (4, 9, "damaged"),
            ],
        ),
    ).gives((1, 1, jan(3), True), (1, 2, jan(5), False), (1, 9, jan(7), False)),
]
