from haulscope import jobs
from tests.examples import (
    Example,
    column,
    jan,
    make_order_shipment_links,
    make_delivered_shipment,
)
from tests.support import records

# Order 2 references an unknown customer and order 3 has a null priority.
# Shipment 2 has a delivery date earlier than its shipment date.
FULFILLMENT_TABLES = {
    "customers": column("customer_type", "B2B"),
    "customer_orders": records(
        "customer_id order_date order_priority",
        (1, jan(2), "express"),
        (9, jan(2), "express"),
        (1, jan(2), None),
    ),
    "shipments": [
        make_delivered_shipment(arrives=3),
        make_delivered_shipment(leaves=20, arrives=13),
        make_delivered_shipment(arrives=1),
        make_delivered_shipment(arrives=9, shipment_status="failed"),
    ],
    "order_shipments": make_order_shipment_links(
        *((1, shipment_id) for shipment_id in (1, 1, 2, 3, 4, 9)),
        (2, 1),
        (3, 1),
        (9, 1),
    ),
}
FAILURE_TABLES = {
    "shipments": column("shipment_date", jan(1), jan(9), jan(31), "2024-02-01"),
    "delivery_events": records(
        "shipment_id event_type delay_reason",
        (1, "failed", None),
        (1, "failed", None),
        (1, "delivered", None),
        (2, "failed", "none"),
        (3, "Failed", "weather"),
        (9, "failed", "weather"),
    ),
}
VOLUME_TABLES = {
    "customers": column("customer_type", "B2B", "B2B", "B2B", "b2b"),
    "customer_orders": records(
        "customer_id order_date total_amount",
        (1, jan(1), "-0.05"),
        (1, jan(31), 0),
        (2, jan(5), None),
        (1, "2024-02-01", None),
        (9, jan(1), 100),
    ),
}
STOCK_TABLES = {
    "products": records(
        "product_category weight_kg", ("tools", "0.25"), ("tools", None)
    ),
    "inventory": records(
        "warehouse_id product_id quantity_on_hand",
        *[
            (1, 1, 4),
            (1, 1, -1),
            (1, 2, 2),
            (1, 1, None),
            (1, 9, 50),
            (2, 1, 0),
            (9, 1, 0),
        ],
    ),
}

EXAMPLES = [
    Example(
        jobs.delivery_time_by_carrier_route,
        shipments=[
            make_delivered_shipment(arrives=2),
            make_delivered_shipment(arrives=3),
            make_delivered_shipment(dest=3, arrives=1),
            make_delivered_shipment(arrives=30),
            make_delivered_shipment(dest=None),
            make_delivered_shipment(carrier=None),
            make_delivered_shipment(leaves=5),
        ],
        order_shipments=make_order_shipment_links(
            *((9, shipment_id) for shipment_id in (1, 1, 1, 2, 3, 5, 6, 7))
        ),
    ).gives(
        ("A", "Cross-Border", "Europe", "Americas", 1, 0.0, 0.0, 0, 0),
        ("A", "Domestic", "Europe", "Europe", 4, 1.3, 1.0, 1, 2),
        in_order=True,
    ),
    Example(
        jobs.delay_reasons_by_route,
        shipments=[
            make_delivered_shipment(),
            make_delivered_shipment(dest=3),
            make_delivered_shipment(dest=None),
            make_delivered_shipment(origin=9),
        ],
        delivery_events=records(
            "shipment_id delay_reason",
            *[(1, "weather"), (1, "weather"), (1, "none"), (1, None), (2, "NONE")],
            *[(3, "weather"), (4, "weather"), (9, "weather")],
        ),
    ).gives(
        ("weather", "Domestic", 2, 66.67),
        ("NONE", "Cross-Border", 1, 33.33),
        in_order=True,
    ),
    Example(jobs.failed_delivery_reasons, **FAILURE_TABLES).gives(
        (None, 2, 66.67), ("none", 1, 33.33), in_order=True
    ),
    Example(jobs.failed_delivery_rate_monthly, **FAILURE_TABLES).gives(
        (jan(1), 3, 2, 66.67), ("2024-02-01", 1, 0, 0.0), in_order=True
    ),
    Example(
        jobs.cost_by_carrier_route,
        shipments=[
            make_delivered_shipment(shipment_cost="-1.01", total_cost=2),
            make_delivered_shipment(shipment_cost=0, shipment_status=None),
            make_delivered_shipment(total_cost=50),
            make_delivered_shipment(dest=None, shipment_cost=50),
            make_delivered_shipment(carrier=None, shipment_cost=50),
        ],
    ).gives(("A", "Domestic", 2, -0.51, 2.0, None, 3.01, None)),
    Example(jobs.fulfillment_time_by_priority, **FULFILLMENT_TABLES).gives(
        ("express", "B2B", 3, 4.3, 1.0, 10.0, 1, 11)
    ),
    Example(jobs.fulfillment_trend_monthly, **FULFILLMENT_TABLES).gives(
        (jan(1), "express", 4, 3.5)
    ),
    Example(jobs.utilization_by_warehouse_type, **STOCK_TABLES).gives(
        ("hub", 2, 201, 3, 0.38), ("regional", 1, 50, 0, 0.0), in_order=True
    ),
    Example(jobs.stockout_rate_by_category, **STOCK_TABLES).gives(
        ("tools", "regional", 1, 1, 0, 100.0),
        ("tools", "hub", 3, 1, 1, 33.33),
        in_order=True,
    ),
    Example(jobs.order_volume_by_customer_type, **VOLUME_TABLES).gives(
        ("B2B", 3, 4, -0.03, -0.05), ("b2b", 1, 0, None, None), in_order=True
    ),
    Example(jobs.order_volume_monthly, **VOLUME_TABLES).gives(
        (jan(1), "B2B", 3, 2, -0.05), ("2024-02-01", "B2B", 1, 1, None), in_order=True
    ),
    Example(jobs.orders_per_customer_percentiles, **VOLUME_TABLES).gives(
        (1.0, 2.0, 2.6, 2.8, 3.0, 3, 1.7)
    ),
    Example(
        jobs.query_dashboard_views,
        shipments=[
            make_delivered_shipment(estimated_delivery=jan(2), shipment_cost=3),
            make_delivered_shipment(shipment_cost=4),
        ],
        delivery_events=column("delay_reason", "weather"),
        **VOLUME_TABLES,
    ).gives(
        (jan(1), 2, 50.0, 0.0, 100.0, 3.5, 7.0, 3),
        ("2024-02-01", *[None] * 6, 1),
        in_order=True,
    ),
]
