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
        jobs.customer_cohort_retention,
        customers=column("customer_type", "B2C", "B2C"),
        customer_orders=records(
            "customer_id order_date",
            *[
                (1, "2023-12-31"),
                (1, jan(1)),
                (1, jan(2)),
                (2, "2023-12-01"),
                (2, "2024-03-01"),
            ],
            (9, jan(1)),
        ),
    ).gives(
        ("B2C", "2023-12-01", 0, 2, 2, 1.0),
        ("B2C", "2023-12-01", 1, 1, 2, 0.5),
        ("B2C", "2023-12-01", 3, 1, 2, 0.5),
    ),
    # The top customer of five places 6 of 10 orders. The top 1% is 0.05 customers,
    # so its prorated share is 0.05 * 0.6 = 0.03.
    Example(
        jobs.order_concentration,
        customers=column("customer_type", *["B2B"] * 6),
        customer_orders=column("customer_id", *[1] * 6, 2, 3, 4, 5, 9),
    ).gives(("B2B", 5, 10, 0.4, 0.03, 0.6)),
    Example(
        jobs.shipment_fact_table,
        shipments=[
            make_delivered_shipment(1, 2, 9),
            make_delivered_shipment(9, None),
            make_delivered_shipment(1, 9),
            make_delivered_shipment(1, 3),
        ],
        products=column("unit_cost", "2.50", None),
        shipment_items=records("product_id quantity", (1, 3), (1, -1), (2, 5), (9, 1)),
        order_shipments=make_order_shipment_links((7, 1), (7, 1), (8, 1)),
        delivery_events=records(
            "shipment_id event_type delay_reason",
            *[(1, "failed", "none"), (1, "x", None), (2, "x", "")],
        ),
    ).gives(
        (1, jan(1), "Domestic", 4, 8, 1, 5.0, 2, 2, False, True),
        (2, jan(1), "Direct", 0, 0, 0, 0.0, 0, 1, True, False),
        (3, jan(1), "Unknown", 0, 0, 0, 0.0, 0, 0, False, False),
        (4, jan(1), "Cross-Border", 0, 0, 0, 0.0, 0, 0, False, False),
    ),
    Example(
        jobs.freight_cost_audit,
        shipments=[
            make_delivered_shipment(
                total_weight=40,
                shipment_cost=110,
                total_cost="115.50",
                cost_amount="107.80",
            ),
            make_delivered_shipment(dest=None, total_weight=40, shipment_cost="110.01"),
            make_delivered_shipment(
                dest=3,
                carrier="Zephmarq",
                total_weight=1,
                shipment_cost=5,
                cost_amount="5.11",
            ),
            make_delivered_shipment(
                carrier="Quillhaul",
                total_weight=1,
                shipment_cost=-3,
                total_cost="-3.16",
            ),
            make_delivered_shipment(total_weight=0, shipment_cost=5),
            make_delivered_shipment(dest=9, total_weight=1, shipment_cost=99),
        ],
    ).gives(
        (2, 110.01, 100.0, True, False, False),
        (3, 5.0, 5.18, False, False, True),
        (4, -3.0, 3.0, True, True, False),
    ),
    # 1.01 is allocated as 0.34, 0.34 and 0.33; -0.05 as -0.03 and -0.02.
    Example(
        jobs.freight_cost_per_order,
        customer_orders=[{}] * 4,
        shipments=column("shipment_cost", "1.01", "-0.05", 7, None),
        order_shipments=make_order_shipment_links(
            (3, 1), (3, 1), (2, 1), (1, 1), (9, 1), (3, 2), (2, 2), (1, 3), (4, 4)
        ),
    ).gives((1, 2, 1, 7.34), (2, 2, 2, 0.31), (3, 2, 2, 0.31)),
    Example(
        jobs.freight_spend_rollup,
        shipments=records(
            "origin_warehouse_id shipment_cost", (1, 12), (2, -2), (3, None), (9, 50)
        ),
    ).gives(
        (2024, "warehouse", "Europe", "DE", 1, 1, 12.0, 1.2),
        (2024, "warehouse", "Europe", "DE", 2, 1, -2.0, -0.2),
        (2024, "warehouse", "Americas", "US", 3, 1, 0.0, 0.0),
        (2024, "country", "Europe", "DE", None, 2, 10.0, 1.0),
        (2024, "country", "Americas", "US", None, 1, 0.0, 0.0),
        (2024, "region", "Europe", None, None, 2, 10.0, 1.0),
        (2024, "region", "Americas", None, None, 1, 0.0, 0.0),
        (2024, "all", None, None, None, 3, 10.0, 1.0),
    ),
    Example(
        jobs.daily_in_transit_backlog,
        shipments=[
            make_delivered_shipment(
                leaves=1, arrives=4, estimated_delivery=jan(2), total_weight="1.5"
            ),
            make_delivered_shipment(leaves=3, arrives=1, estimated_delivery=jan(5)),
            make_delivered_shipment(leaves=3, arrives=1),
            make_delivered_shipment(leaves=9, arrives=9, estimated_delivery=jan(20)),
            make_delivered_shipment(9, leaves=7, arrives=8),
        ],
    ).gives(
        (1, jan(1), 1, 0, 1.5),
        (1, jan(2), 1, 0, 1.5),
        (1, jan(3), 2, 1, 1.5),
        (1, jan(4), 1, 0, 0.0),
        (9, jan(7), 1, 0, 0.0),
    ),
    Example(
        jobs.event_transition_times,
        delivery_events=[
            {
                "shipment_id": shipment_id,
                "event_type": event_type,
                "event_timestamp": f"{jan(1)} {time}:00",
            }
            for shipment_id, event_type, time in [
                *[
                    (1, "b", "01:00"),
                    (1, "a", "00:00"),
                    (1, "c", "01:00"),
                    (1, "b", "01:00"),
                ],
                *[(2, "a", "00:00"), (2, "c", "25:00"), (2, "b", "03:00")],
                *[(3, "a", "00:00"), (3, "b", "11:00")],
            ]
        ],
    ).gives(("a", "b", 3, 5.0, 3.0, 10.2), ("b", "c", 1, 0.0, 0.0, 0.0)),
    Example(
        jobs.primary_delay_reason_by_season,
        shipments=column("shipment_date", jan(1), "2021-01-31", jan(2), jan(3)),
        delivery_events=records(
            "shipment_id delay_reason",
            *[
                (1, "customs"),
                (1, "capacity"),
                (2, "capacity"),
                (2, "weather"),
                (3, "Weather"),
            ],
        ),
    ).gives((1, "capacity", 1, 0.25), (1, "weather", 1, 0.25), (1, "none", 2, 0.5)),
    # Product 3 falls below the minimum support because one of its five shipments has quantity 0.
    # Product 4 only increases the total basket count.
    Example(
        jobs.co_shipped_product_pairs,
        products=[{}] * 4,
        shipment_items=records(
            "shipment_id product_id quantity",
            *(
                (shipment_id, product_id, 1)
                for shipment_id in range(5)
                for product_id in (1, 2, 2, 9)
            ),
            *((shipment_id, 3, shipment_id) for shipment_id in range(5)),
            *[(5, 1, 1), (6, 4, 1), (7, 9, 1)],
        ),
    ).gives((1, 2, 5, 6, 5, 7 / 6)),
    Example(
        jobs.product_abc_classes,
        products=column("unit_cost", 5, 40, 15, -1, None),
        shipment_items=records(
            "product_id quantity", (1, 1), (2, 1), (2, 1), (3, 1), (3, -1), (4, 1)
        ),
    ).gives(
        (2, 80.0, 1, 0.8, "A"),
        (3, 15.0, 2, 0.95, "B"),
        (1, 5.0, 3, 1.0, "C"),
        (4, 0.0, 4, 1.0, "C"),
        (5, 0.0, 5, 1.0, "C"),
    ),
    Example(
        jobs.category_attribute_profile, products=column("weight_kg", 2, 8, 0, None)
    ).gives(("x", "weight_kg", 2, 4.0, 2.0, 2.0, 8.0)),
    Example(
        jobs.carrier_scorecard,
        shipments=[
            make_delivered_shipment(
                estimated_delivery=jan(2), shipment_cost=6, total_weight=4
            ),
            make_delivered_shipment(
                estimated_delivery=jan(1), shipment_cost=-6, total_weight=4
            ),
            make_delivered_shipment(
                shipment_date="2024-03-31", estimated_delivery=jan(9)
            ),
            make_delivered_shipment(carrier="B", estimated_delivery=jan(9)),
            make_delivered_shipment(carrier="C", estimated_delivery=jan(9)),
            make_delivered_shipment(carrier="D"),
            make_delivered_shipment(carrier=None),
        ],
        delivery_events=column("event_type", "failed", "failed"),
        shipment_items=column(
            "condition_on_arrival", "damaged", "missing", None, "good"
        ),
    ).gives(
        (jan(1), "A", 3, 0.5, 1 / 3, 0.25, 1.5, 3),
        (jan(1), "B", 1, 1.0, 0.0, None, None, 1),
        (jan(1), "C", 1, 1.0, 0.0, None, None, 1),
        (jan(1), "D", 1, None, 0.0, None, None, None),
    ),
    Example(
        jobs.expand_claim_units,
        products=column("unit_cost", "1.25"),
        shipment_items=records(
            "product_id quantity condition_on_arrival",
            *[
                (1, 2, "damaged"),
                (9, 1, "missing"),
                (1, 0, "missing"),
                (1, 1, "Damaged"),
            ],
        ),
    ).gives((1, 1, 1, 1, 1.25), (1, 2, 1, 1, 1.25), (2, 1, 1, 9, None)),
    # Order 1 is perfect, 2 damaged, 3 late and 4 undelivered; orders 5 and 6 are excluded.
    Example(
        jobs.perfect_order_rate,
        customer_orders=column("requested_delivery_date", *[jan(5)] * 5, "2023-12-31"),
        shipments=[
            make_delivered_shipment(arrives=5),
            make_delivered_shipment(arrives=1),
            make_delivered_shipment(arrives=6),
            make_delivered_shipment(shipment_status=None),
        ],
        shipment_items=records(
            "shipment_id condition_on_arrival", (1, None), (2, "missing")
        ),
        order_shipments=make_order_shipment_links(
            (1, 1), (1, 9), (2, 1), (2, 2), (3, 3), (4, 1), (4, 4), (5, 9), (6, 1)
        ),
    ).gives((jan(1), 4, 3, 2, 1, 0.25)),
]
