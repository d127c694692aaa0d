from haulscope import jobs
from tests.examples import WAREHOUSE_ROWS, Example, column, jan, make_delivered_shipment
from tests.support import records

# Seasonal weights for a Saturday and Sunday in December and the following Monday in January.
NEW_YEAR = {"2023-12-30": 0.6 * 2, "2023-12-31": 0.4 * 2, jan(1): 0.8 * 1.15}
NOON = "2024-01-05 12:00:00"

EXAMPLES = [
    Example(
        jobs.seasonal_order_plan,
        customer_orders=column("order_date", "2023-12-30", jan(1), jan(1)),
    ).gives(
        *(
            (day, weight / 2.92, 3 * weight / 2.92, actual_orders)
            for (day, weight), actual_orders in zip(NEW_YEAR.items(), [1, 0, 2])
        )
    ),
    Example(
        jobs.warehouse_throughput_shares,
        warehouses=WAREHOUSE_ROWS
        + records("warehouse_type capacity_sqft", ("micro-fulfillment", 0), ("Hub", 7)),
        shipments=column("origin_warehouse_id", 1, 1, 1, 5, 9),
    ).gives(
        (1, 100 / 401 * 2 / 3, 3, 0.75),
        (2, 1 / 3, 0, 0.0),
        (3, 301 / 401 * 2 / 3, 0, 0.0),
        (4, 0.0, 0, 0.0),
        (5, 0.0, 1, 0.25),
    ),
    # The quotas for the 36 unallocated slots are 14.4, 14.4 and 7.2. The leftover slot goes to
    # the largest remainder, with ties broken by the lowest customer ID.
    Example(
        jobs.apportion_order_slots,
        customers=[{}] * 4,
        customer_orders=column("customer_id", 1, 2, 2, 3, 3, 9),
    ).gives((1, 1, 8), (2, 2, 16), (3, 2, 15), (4, 0, 1)),
    # The 90-day lookback window ending on 31 March starts on 2 January.
    Example(
        jobs.reorder_list,
        inventory=records(
            "product_id quantity_on_hand reorder_level last_updated",
            *[
                (1, 99, 10, NOON),
                (1, 5, 10, NOON),
                (1, 99, 10, "2025"),
                (1, None, 10, NOON),
            ],
            *[(2, -3, 0, None), (3, 10, 10, NOON), (4, 1, 2, NOON)],
        ),
        shipments=column("shipment_date", jan(1), jan(2), "2024-03-31"),
        shipment_items=records(
            "shipment_id product_id quantity",
            *[(1, 1, 50), (2, 1, 4), (3, 1, 5), (3, 1, -2), (3, 2, 1)],
        ),
    ).gives((1, 1, 5, 10, 9, 50.0), (1, 2, -3, 0, 1, 0.0), (1, 4, 1, 2, 0, None)),
    Example(
        jobs.estimate_transit_dates,
        shipments=[
            make_delivered_shipment(1, None, estimated_delivery=jan(6)),
            make_delivered_shipment(2, 1, estimated_delivery=jan(8)),
            make_delivered_shipment(1, 3, estimated_delivery=jan(7)),
            make_delivered_shipment(2, 3),
            make_delivered_shipment(9, 1),
            make_delivered_shipment(1, 9),
        ],
    ).gives(
        (1, jan(4), jan(6), True),
        (2, jan(5), jan(7), False),
        (3, jan(7), jan(11), True),
        (4, jan(11), jan(17), None),
    ),
    Example(
        jobs.expected_event_chains,
        shipments=records(
            "estimated_delivery shipment_status",
            *[(jan(3), None), (None, None), (jan(30), "returned")],
        ),
        delivery_events=column("shipment_id", 1),
    ).gives(
        (2, 1, "picked", "2024-01-01 00:00:00", "2024-01-01 04:00:00"),
        (2, 2, "delivered", "2024-01-01 06:00:00", "2024-01-03 04:00:00"),
        (3, 1, "picked", "2024-01-01 00:00:00", "2024-01-01 04:00:00"),
        (3, 2, "in_transit", "2024-01-01 06:00:00", "2024-01-03 04:00:00"),
        (3, 3, "in_transit", "2024-01-01 18:00:00", "2024-01-06 04:00:00"),
        (3, 4, "out_for_delivery", "2024-01-01 19:00:00", "2024-01-07 04:00:00"),
        (3, 5, "failed", "2024-01-01 20:00:00", "2024-01-08 04:00:00"),
    ),
    Example(
        jobs.stock_movement_ledger,
        inventory=records(
            "warehouse_id quantity_on_hand last_updated",
            *[(1, 99, NOON), (1, 5, NOON), (1, None, "2024-02-01 00:00:00")],
            *[(2, 0, NOON), (3, 1, "")],
        ),
        shipments=[
            make_delivered_shipment(1, 2, leaves=5, arrives=6),
            make_delivered_shipment(
                1, 2, leaves=7, arrives=8, shipment_status="failed"
            ),
            make_delivered_shipment(3, 1, leaves=7, arrives=7),
            make_delivered_shipment(3, 1, leaves=20, arrives=19),
        ],
        shipment_items=records(
            "shipment_id quantity", (1, 2), (2, 4), (2, 4), (2, -1), (3, 1), (4, 9)
        ),
    ).gives(
        (1, 1, jan(5), 0, 0, 5, False),
        (1, 1, jan(7), 1, 8, -2, True),
        (2, 1, jan(5), 0, 0, 0, True),
        (2, 1, jan(6), 2, 0, 2, False),
    ),
]
