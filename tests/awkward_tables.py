"""Small tables dense with edge cases: ties, nulls, extreme values, skewed keys and malformed text.

All values, including the corrupted ones, are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from haulscope import schema

MALFORMED_DATES = [
    *(
        None,
        "",
        "2024",
        "2024-3-5",
        "2023-02-30",
        "0000-01-01",
        "05/03/2024",
        "+2024-03-05",
    ),
    *(" 2024-03-05", "2024-03-05 ", "2024-03-05\n", "2024-03-05 tbc", "２０２４-03-05"),
]
MALFORMED_TIMESTAMPS = [
    *(None, "", "n/a", "2024-03-05", "2024-03-05T10:00:00", "2024-03-05 24:00:00"),
    *(
        "2024-03-05 10:00:60",
        "2023-02-29 10:00:00",
        "2024-03-05 10:00:00.5",
        "2024-03-05 1:00:00",
    ),
]
EDGE_CASE_STRINGS = [
    "",
    " ",
    " padded ",
    'say "hi", twice',
    "two\nlines",
    "a\r\nb",
    "\\N",
    "v2.0",
    "Ø😀é",
]
AMOUNTS = [
    None,
    0,
    "-0.01",
    "0.01",
    "0.02",
    "-25.55",
    "10.00",
    "10.01",
    "11.00",
    "99999999.99",
]
CARRIERS = [
    "Quillhaul",
    "Quillhaul",
    "Brontavex",
    "Zephmarq",
    "Ostrelpost",
    "zephmarq ",
    "",
    None,
]

SHIPMENTS = 400
ORDERS = 300
PRODUCTS = 220
CUSTOMERS = 60
WAREHOUSES = 12


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _RandomRowGenerator(seed)
    corrections = [generator.correction(row_number) for row_number in range(1, 201)]
    return {
        "warehouses": [generator.warehouse() for _ in range(WAREHOUSES)],
        "products": [generator.product() for _ in range(PRODUCTS)],
        "customers": [generator.customer() for _ in range(CUSTOMERS)],
        "inventory": [generator.stock_count() for _ in range(300)],
        "customer_orders": [generator.order() for _ in range(ORDERS)],
        "shipments": [generator.shipment() for _ in range(SHIPMENTS)],
        "order_shipments": [generator.link() for _ in range(400)],
        "shipment_items": [generator.item() for _ in range(2000)],
        "delivery_events": [generator.scan() for _ in range(1000)],
        "shipment_corrections": corrections + generator.sample(corrections, 20),
        "staged_shipments": [generator.staged_shipment() for _ in range(500)],
    }


class _RandomRowGenerator(random.Random):
    def id_among(self, max_id: int) -> int:
        """Return a skewed foreign key: a third of values are one hot key, and some are orphaned."""
        return 3 if self.random() < 1 / 3 else self.randint(-1, max_id + max_id // 10)

    def category(
        self, allowed: tuple[str, ...], *extra_values: str | None
    ) -> str | None:
        malformed_values = [allowed[0].swapcase(), f"{allowed[-1]} ", f"\t{allowed[0]}"]
        dirty_values = [*malformed_values, "unknown", "", *extra_values]
        return self.choice(
            dirty_values if self.random() < 0.15 else [allowed[0], *allowed]
        )

    def day(self) -> date:
        return date(2023, 11, 20) + timedelta(self.randrange(130))

    def day_as_text(self, base_date: date) -> str | None:
        valid_date = str(base_date + timedelta(self.randint(-2, 40)))
        return self.choice(MALFORMED_DATES) if self.random() < 0.2 else valid_date

    def time_as_text(self) -> str | None:
        """Return a timestamp string around a DST gap, or occasionally a malformed value.

        Valid timestamps are often exactly a week or a month apart.
        """
        days = self.choice([-30, -14, -7, -1, 0, 7, 30])
        offset = timedelta(days=days, seconds=self.randrange(3))
        valid_timestamp = str(datetime(2024, 3, 10, 2, 30) + offset)
        return (
            self.choice(MALFORMED_TIMESTAMPS)
            if self.random() < 0.15
            else valid_timestamp
        )

    def warehouse(self) -> dict:
        return {
            "warehouse_name": self.choice(EDGE_CASE_STRINGS),
            "warehouse_type": self.category(schema.WAREHOUSE_TYPES),
            "country": self.choice(["Tolvara", "Tolvara", "tolvara", "Quenmark"]),
            "region": self.category(schema.REGIONS),
            "capacity_sqft": self.choice([0, -50, 7, 2000, 80_000, 2**31 - 1]),
            "operational_since": self.choice(
                ["0001-01-01", "1582-10-10", "9999-12-31", "", None]
            ),
            "is_active": self.choice([True, False, None]),
        }

    def product(self) -> dict:
        return {
            "sku": self.choice(
                [
                    "A-1",
                    " a-1",
                    "é",
                    "É",
                    f"K-{self.randrange(150)}",
                    f"{self.random():.6}",
                ]
            ),
            "product_name": self.choice([*EDGE_CASE_STRINGS, "😀" * 150, "long " * 40]),
            "product_category": self.choice(
                ["tools", "Tools", "toys", f"rare {self.randrange(40)}"]
            ),
            "weight_kg": self.choice([None, 0, -1, "0.01", 1, 1, "2.50", "999999.99"]),
            "unit_cost": self.choice(AMOUNTS),
            "fragile_flag": self.choice([True, False, None]),
            "created_at": self.choice(
                [None, "2024-03-10 02:30:00", "2020-01-01 00:00:00.250"]
            ),
        }

    def customer(self) -> dict:
        email = f"box{self.randrange(12)}@example.test"
        return {
            "customer_name": self.choice(EDGE_CASE_STRINGS),
            "customer_type": self.category(schema.CUSTOMER_TYPES),
            "email": self.choice(
                [None, "", "n/a", "é@x", "É@x", email, f" {email.upper()} "]
            ),
            "country": self.choice(["Tolvara", "Quenmark"]),
            "city": self.choice([None, "", "Elselza"]),
            "account_status": self.category(schema.ACCOUNT_STATUSES, None),
            "onboarded_date": self.choice([None, self.day()]),
            "create_date": self.time_as_text(),
        }

    def stock_count(self) -> dict:
        warehouse_id = self.id_among(WAREHOUSES - 3)
        quantity = self.choice(
            [None, -7, -1, 0, 1, 2, 5, 40, 2**31 - 1 if warehouse_id == 2 else 9]
        )
        return {
            "warehouse_id": warehouse_id,
            "product_id": self.id_among(PRODUCTS // 4),
            "quantity_on_hand": None if warehouse_id == 1 else quantity,
            "reorder_level": self.choice([None, -3, 0, 5, 50]),
            "stock_status": self.category(schema.STOCK_STATUSES, None),
            "last_updated": self.time_as_text(),
        }

    def order(self) -> dict:
        order_date = self.day()
        return {
            "customer_id": self.id_among(CUSTOMERS),
            "order_date": order_date,
            "order_priority": self.category(schema.ORDER_PRIORITIES, None),
            "requested_delivery_date": self.day_as_text(order_date),
            "fulfillment_warehouse_id": self.choice([None, self.id_among(WAREHOUSES)]),
            "order_status": self.category(schema.ORDER_STATUSES, None),
            "total_amount": self.choice([*AMOUNTS, "9999999999.99"]),
        }

    def shipment(self) -> dict:
        shipment_date = self.day()
        estimated_delivery = shipment_date + timedelta(self.randint(-2, 16))
        return {
            "origin_warehouse_id": self.id_among(WAREHOUSES),
            "dest_warehouse_id": (
                None if self.random() < 0.2 else self.randint(0, WAREHOUSES)
            ),
            "shipment_date": shipment_date,
            "carrier": self.choice(CARRIERS),
            "estimated_delivery": None if self.random() < 0.1 else estimated_delivery,
            "actual_delivery": self.day_as_text(shipment_date),
            "shipment_status": self.category(
                ("delivered", *schema.SHIPMENT_STATUSES), None
            ),
            "total_weight": self.choice(
                [*AMOUNTS, "0.85", "1.01", "1.15", "1.16", "4.00"]
            ),
            "shipment_cost": self.choice(
                [*AMOUNTS, self.randrange(9000), self.randrange(9000)]
            ),
            "total_cost": self.choice([*AMOUNTS, "10.50", "10.51"]),
            "cost_amount": self.choice([*AMOUNTS, "10.20", "10.21"]),
        }

    def link(self) -> dict:
        return {
            "order_id": self.id_among(ORDERS),
            "shipment_id": self.id_among(SHIPMENTS),
        }

    def item(self) -> dict:
        condition = self.category(schema.ITEM_CONDITIONS, None)
        large_quantity = (
            2**31 - 1 if condition == "good" and self.random() < 0.1 else 20
        )
        return {
            "shipment_id": self.id_among(SHIPMENTS),
            "product_id": self.choice(
                [self.id_among(PRODUCTS), self.id_among(PRODUCTS), 5, 6]
            ),
            "quantity": self.choice([-2, 0, 1, 1, 1, 3, large_quantity]),
            "condition_on_arrival": condition,
        }

    def scan(self) -> dict:
        return {
            "shipment_id": self.id_among(SHIPMENTS),
            "event_type": self.category(schema.EVENT_TYPES),
            "event_timestamp": self.time_as_text(),
            "location": self.choice([None, "", "Elselza"]),
            "delay_reason": self.category(("none", *schema.DELAY_REASONS), None),
        }

    def staged_shipment(self) -> dict:
        """Return a staged shipment row with a skewed batch ID.

        One batch gets a third of the rows; most others are small enough to be accepted.
        """
        boundary_cases = [
            *(
                {name: None}
                for name in ("shipment_id", "origin_warehouse_id", "shipment_date")
            ),
            *(
                {"carrier": "😀" * 30},
                {"carrier": "x" * 30 + " "},
                {"shipment_status": "é" * 21},
            ),
            {"shipment_id": None, "actual_delivery": "x" * 21},
        ]
        return {
            **self.shipment(),
            "batch_id": self.id_among(200),
            "shipment_id": self.id_among(SHIPMENTS + 100),
            **(self.choice(boundary_cases) if self.random() < 0.1 else {}),
        }

    def correction(self, row_number: int) -> dict:
        return {
            **self.shipment(),
            "correction_id": row_number * 37 % 211,
            "changed_at": self.choice(["2024-03-10 02:30:00", "2024-03-10 03:10:00"]),
            "shipment_id": self.id_among(SHIPMENTS),
        }
