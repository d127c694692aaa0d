from haulscope import jobs
from tests.examples import Example, column, jan, make_order_shipment_links
from tests.support import records

# Only the first value is both parseable and earlier than the default date, 1 January 2024.
TEXT_DATES = ("2023-12-31", jan(1), "", "2023-02-30", " 2023-12-30", "2023-12-3", None)
DIRTY_TABLES = {
    "products": column("sku", *(f"S{i}" for i in range(19)), "S0"),
    "shipments": column("actual_delivery", *TEXT_DATES),
    "customer_orders": [
        {"requested_delivery_date": text, "order_priority": text} for text in TEXT_DATES
    ],
    "shipment_items": records("shipment_id product_id", (1, 99), (1, 99), (99, 1)),
    "delivery_events": column("shipment_id", 1, 1, 2, 99),
    "inventory": records(
        "product_id quantity_on_hand", (99, -1), (1, 0), (1, 5), (1, None)
    ),
    "order_shipments": make_order_shipment_links((1, 98), (1, 99), (99, 99)),
}
MIDNIGHTS = ("2023-12-31 00:00:00", "2024-01-01 00:00:00")

EXAMPLES = [
    Example(jobs.quality_orphan_products, **DIRTY_TABLES).gives(
        ("Orphaned Product IDs in shipment_items", 3, 2, 66.67, "8-10%")
    ),
    Example(jobs.quality_impossible_dates, **DIRTY_TABLES).gives(
        ("Impossible Delivery Dates", 6, 1, 16.67, "5%")
    ),
    Example(jobs.quality_missing_events, **DIRTY_TABLES).gives(
        ("Shipments Missing Delivery Events", 7, 5, 71.43, "15%")
    ),
    Example(jobs.quality_past_requested_dates, **DIRTY_TABLES).gives(
        ("Past Requested Delivery Date", 6, 1, 16.67, "5%")
    ),
    Example(jobs.quality_negative_inventory, **DIRTY_TABLES).gives(
        ("Negative Inventory", 3, 1, 33.33, "~3%")
    ),
    Example(jobs.quality_null_rates, **DIRTY_TABLES).gives(
        ("Nulls in customer_orders.order_priority", 7, 1, 14.29, "3-5%"),
        ("Nulls in customer_orders.fulfillment_warehouse_id", 7, 7, 100.0, "3-5%"),
        ("Nulls in shipments.carrier", 7, 7, 100.0, "3-5%"),
        ("Nulls in shipments.shipment_cost", 7, 7, 100.0, "3-5%"),
        ("Nulls in inventory.quantity_on_hand", 4, 1, 25.0, "3-5%"),
        ("Nulls in inventory.reorder_level", 4, 4, 100.0, "3-5%"),
    ),
    Example(jobs.quality_summary, **DIRTY_TABLES | {"inventory": []}).gives(
        ("Duplicate SKUs", 5.0, "2%", "PASS"),
        ("Impossible Delivery Dates", 16.67, "5%", "REVIEW"),
        ("Negative Inventory", None, "~3%", "REVIEW"),
        ("Orphaned Product IDs", 66.67, "8-10%", "REVIEW"),
        ("Past Requested Delivery Date", 16.67, "5%", "REVIEW"),
        ("Shipments Missing Events", 71.43, "15%", "REVIEW"),
        in_order=True,
    ),
    Example(jobs.quality_trend_monthly, **DIRTY_TABLES).gives(
        (jan(1), 7, 1.0, 5 / 7, 1 / 7, 1 / 7)
    ),
    Example(
        jobs.allowed_values_audit,
        shipments=column(
            "shipment_status", "failed", None, " Failed", " Failed", "", "failed\t"
        ),
    ).gives(
        ("shipments", "shipment_status", " Failed", 2, "failed"),
        ("shipments", "shipment_status", "", 1, None),
        ("shipments", "shipment_status", "failed\t", 1, None),
    ),
    Example(
        jobs.text_date_audit,
        shipments=DIRTY_TABLES["shipments"],
        inventory=column("last_updated", MIDNIGHTS[1], jan(5), "2024-01-05 24:00:00"),
    ).gives(
        ("operational_since", 3, 0, 0, 0, None, None),
        ("requested_delivery_date", 0, 0, 0, 0, None, None),
        ("actual_delivery", 1, 1, 2, 3, *MIDNIGHTS),
        ("create_date", 0, 0, 0, 0, None, None),
        ("last_updated", 0, 0, 1, 2, MIDNIGHTS[1], MIDNIGHTS[1]),
        ("event_timestamp", 0, 0, 0, 0, None, None),
    ),
    Example(jobs.dangling_reference_audit, **DIRTY_TABLES).gives(
        ("inventory.warehouse_id", 4, 0, 0),
        ("inventory.product_id", 4, 1, 1),
        ("customer_orders.customer_id", 7, 7, 1),
        ("customer_orders.fulfillment_warehouse_id", 0, 0, 0),
        ("shipments.origin_warehouse_id", 7, 0, 0),
        ("shipments.dest_warehouse_id", 0, 0, 0),
        ("order_shipments.order_id", 3, 1, 1),
        ("order_shipments.shipment_id", 3, 3, 2),
        ("shipment_items.shipment_id", 3, 1, 1),
        ("shipment_items.product_id", 3, 2, 1),
        ("delivery_events.shipment_id", 4, 1, 1),
    ),
    Example(
        jobs.order_fulfillment_audit,
        customer_orders=[
            {"order_date": jan(10), "order_status": status}
            for status in ("shipped", "cancelled", "delivered", None, "Shipped")
        ],
        shipments=records(
            "shipment_date shipment_status",
            (jan(12), "returned"),
            (jan(10), None),
            (jan(8), None),
        ),
        order_shipments=records(
            "order_id shipment_id fulfillment_date",
            *[(1, 9, jan(1)), (2, 1, jan(12)), (2, 1, None), (2, 2, jan(10))],
            *[(3, 1, jan(11)), (3, 1, jan(13)), (3, 2, jan(9)), (4, 3, jan(9))],
        ),
    ).gives(
        (1, "no_shipment", 0, jan(10), "shipped", None),
        (2, "unexpected_shipment", 2, jan(10), "cancelled", None),
        (3, "undelivered_shipment", 1, jan(10), "delivered", None),
        (3, "packed_out_of_range", 2, jan(10), "delivered", None),
        (4, "shipped_before_order", 1, jan(10), None, None),
    ),
]
