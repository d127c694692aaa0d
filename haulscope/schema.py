"""The logistics data model: nine source tables and three raw feeds.

The loader, the audits and the database sink all derive their constraints from these schemas.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
STRING = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()

# Sentinel default that resolves to the load timestamp.
LOAD_TIME = "<load time>"


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    Attributes:
        limit: Maximum string length in Unicode characters.
        default: String value used on load when the column is missing from a file.
        allowed: Accepted values for a categorical column. Audited, not enforced.
        refers_to: The table that this foreign key references. Audited, not enforced.
        spells: Set for a string column that should parse as a date or a timestamp.
    """

    name: str
    type: DataType
    limit: int | None = None
    required: bool = False
    default: str | None = None
    allowed: tuple[str, ...] = ()
    refers_to: str | None = None
    spells: Literal["date", "time"] | None = None


@dataclass(frozen=True)
class TableSchema:
    """A table's name and fields. In a source table, the first field is the primary key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def text_fields(self) -> list[Field]:
        return [field for field in self.fields if field.type == STRING]

    @property
    def struct(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


# Allowed values for the categorical columns.
WAREHOUSE_TYPES = ("hub", "regional", "micro-fulfillment")
REGIONS = ("Americas", "Europe", "Asia-Pacific")
CUSTOMER_TYPES = ("B2B", "B2C")
ACCOUNT_STATUSES = ("active", "suspended", "closed")
STOCK_STATUSES = ("in_stock", "low_stock", "out_of_stock")
ORDER_PRIORITIES = ("standard", "express", "critical")
ORDER_STATUSES = ("delivered", "shipped", "processing", "cancelled")
SHIPMENT_STATUSES = ("delivered", "in_transit", "failed", "returned")
ITEM_CONDITIONS = ("good", "damaged", "missing")
EVENT_TYPES = ("picked", "in_transit", "out_for_delivery", "delivered", "failed")
DELAY_REASONS = ("weather", "customs", "capacity", "address_issue", "none")

WAREHOUSES = TableSchema(
    "warehouses",
    (
        Field("warehouse_id", BIGINT, required=True),
        Field("warehouse_name", STRING, 100, required=True),
        Field("warehouse_type", STRING, 30, required=True, allowed=WAREHOUSE_TYPES),
        Field("country", STRING, 50, required=True),
        Field("city", STRING, 80, required=True),
        Field("region", STRING, 30, required=True, allowed=REGIONS),
        Field("capacity_sqft", INT, required=True),
        Field("operational_since", STRING, 20, spells="date"),
        Field("is_active", BOOLEAN, default="true"),
    ),
)

PRODUCTS = TableSchema(
    "products",
    (
        Field("product_id", BIGINT, required=True),
        Field("sku", STRING, 20, required=True),
        Field("product_name", STRING, 150, required=True),
        Field("product_category", STRING, 50, required=True),
        Field("weight_kg", DecimalType(8, 2)),
        Field("unit_cost", DecimalType(10, 2)),
        Field("fragile_flag", BOOLEAN),
        Field("supplier_id", BIGINT),
        Field("created_at", TIMESTAMP_NTZ, default=LOAD_TIME),
    ),
)

CUSTOMERS = TableSchema(
    "customers",
    (
        Field("customer_id", BIGINT, required=True),
        Field("customer_name", STRING, 120, required=True),
        Field("customer_type", STRING, 10, required=True, allowed=CUSTOMER_TYPES),
        Field("email", STRING, 150),
        Field("country", STRING, 50, required=True),
        Field("city", STRING, 80),
        Field("account_status", STRING, 20, default="active", allowed=ACCOUNT_STATUSES),
        Field("onboarded_date", DATE),
        Field("create_date", STRING, 30, spells="time"),
    ),
)

INVENTORY = TableSchema(
    "inventory",
    (
        Field("inventory_id", BIGINT, required=True),
        Field("warehouse_id", BIGINT, required=True, refers_to="warehouses"),
        Field("product_id", BIGINT, required=True, refers_to="products"),
        Field("quantity_on_hand", INT),
        Field("reorder_level", INT),
        Field("stock_status", STRING, 20, allowed=STOCK_STATUSES),
        Field("last_updated", STRING, 30, spells="time"),
    ),
)

CUSTOMER_ORDERS = TableSchema(
    "customer_orders",
    (
        Field("order_id", BIGINT, required=True),
        Field("customer_id", BIGINT, required=True, refers_to="customers"),
        Field("order_date", DATE, required=True),
        Field("order_priority", STRING, 20, allowed=ORDER_PRIORITIES),
        Field("requested_delivery_date", STRING, 20, spells="date"),
        Field("fulfillment_warehouse_id", BIGINT, refers_to="warehouses"),
        Field("order_status", STRING, 20, default="processing", allowed=ORDER_STATUSES),
        Field("total_amount", DecimalType(12, 2)),
    ),
)

SHIPMENTS = TableSchema(
    "shipments",
    (
        Field("shipment_id", BIGINT, required=True),
        Field("origin_warehouse_id", BIGINT, required=True, refers_to="warehouses"),
        Field("dest_warehouse_id", BIGINT, refers_to="warehouses"),
        Field("shipment_date", DATE, required=True),
        Field("carrier", STRING, 30),
        Field("estimated_delivery", DATE),
        Field("actual_delivery", STRING, 20, spells="date"),
        Field(
            "shipment_status",
            STRING,
            20,
            default="in_transit",
            allowed=SHIPMENT_STATUSES,
        ),
        Field("total_weight", DecimalType(10, 2)),
        Field("shipment_cost", DecimalType(10, 2)),
        Field("total_cost", DecimalType(10, 2)),
        Field("cost_amount", DecimalType(10, 2)),
    ),
)

ORDER_SHIPMENTS = TableSchema(
    "order_shipments",
    (
        Field("order_shipment_id", BIGINT, required=True),
        Field("order_id", BIGINT, required=True, refers_to="customer_orders"),
        Field("shipment_id", BIGINT, required=True, refers_to="shipments"),
        Field("fulfillment_date", DATE),
    ),
)

SHIPMENT_ITEMS = TableSchema(
    "shipment_items",
    (
        Field("shipment_item_id", BIGINT, required=True),
        Field("shipment_id", BIGINT, required=True, refers_to="shipments"),
        Field("product_id", BIGINT, required=True, refers_to="products"),
        Field("quantity", INT, required=True, default="1"),
        Field("condition_on_arrival", STRING, 20, allowed=ITEM_CONDITIONS),
    ),
)

DELIVERY_EVENTS = TableSchema(
    "delivery_events",
    (
        Field("event_id", BIGINT, required=True),
        Field("shipment_id", BIGINT, required=True, refers_to="shipments"),
        Field("event_type", STRING, 30, required=True, allowed=EVENT_TYPES),
        Field("event_timestamp", STRING, 30, spells="time"),
        Field("location", STRING, 100),
        Field("delay_reason", STRING, 50, allowed=DELAY_REASONS),
    ),
)

SHIPMENT_CORRECTIONS = TableSchema(
    "shipment_corrections",
    (
        Field("correction_id", BIGINT, required=True),
        Field("changed_at", TIMESTAMP_NTZ, required=True),
        *SHIPMENTS.fields,
    ),
)

# Shipment rows staged by an external writer, before validation.
STAGED_SHIPMENTS = TableSchema(
    "staged_shipments",
    (
        Field("staged_row_id", BIGINT, required=True),
        Field("batch_id", BIGINT, required=True),
        *(Field(field.name, field.type) for field in SHIPMENTS.fields),
    ),
)

CSV_LINES = TableSchema(
    "csv_lines",
    (
        Field("file_id", BIGINT, required=True),
        Field("line_no", BIGINT, required=True),
        Field("table_name", STRING, required=True),
        Field("line_text", STRING, required=True),
    ),
)

SOURCE_TABLES = {
    table.name: table
    for table in (
        WAREHOUSES,
        PRODUCTS,
        CUSTOMERS,
        INVENTORY,
        CUSTOMER_ORDERS,
        SHIPMENTS,
        ORDER_SHIPMENTS,
        SHIPMENT_ITEMS,
        DELIVERY_EVENTS,
    )
}
FEEDS = {
    feed.name: feed for feed in (SHIPMENT_CORRECTIONS, STAGED_SHIPMENTS, CSV_LINES)
}
ALL_TABLES = SOURCE_TABLES | FEEDS

# Fact tables grow with business volume. The shipment detail tables among them reference a shipment.
SHIPMENT_DETAILS = ("order_shipments", "shipment_items", "delivery_events")
FACT_TABLES = ("customer_orders", "shipments", *SHIPMENT_DETAILS)

# Row counts of a complete extract: the default baseline for the row-count and export checks.
EXPECTED_ROWS = {
    "warehouses": 50,
    "products": 10_000,
    "customers": 50_000,
    "inventory": 25_000,
    "customer_orders": 500_000,
    "shipments": 800_000,
    "order_shipments": 500_000,
    "shipment_items": 2_000_000,
    "delivery_events": 1_500_000,
}
