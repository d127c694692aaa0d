from datetime import date
from decimal import Decimal
from itertools import product

from haulscope import jobs
from haulscope.equivalent_sql import equivalent_sql
from haulscope.sources.published import Table
from tests.support import (
    assert_same_as_sql,
    connect_duckdb,
    read_published,
    records,
    stopping_at,
    to_tuples,
)


def assert_complete_dashboard(spark, summary_df, folder: str, out: str) -> None:
    connection = connect_duckdb(folder)
    panel_stats = to_tuples(summary_df)
    assert len({name for name, *_ in panel_stats}) == len(panel_stats) == 27
    for name, *stats in panel_stats:
        sql = equivalent_sql(getattr(jobs, name))
        assert_same_as_sql(
            read_published(spark, out, name), connection, f"FROM ({sql})"
        )
        expected = connection.sql(sql).to_arrow_table()
        assert stats == [
            *expected.shape,
            sum(column.null_count for column in expected.columns),
        ]


def test_resumed_refresh_computes_only_missing_panels(spark, awkward, out):
    with stopping_at("delay_rate_monthly"):
        jobs.dashboard_refresh(spark, awkward, out, run_id="monday")
    folders_before_resume = Table(spark, f"{out}/cost_trend_monthly").folders()

    summary_df = jobs.dashboard_refresh(spark, awkward, out, run_id="monday")
    assert_complete_dashboard(spark, summary_df, awkward, out)
    assert Table(spark, f"{out}/cost_trend_monthly").folders() == folders_before_resume


def test_refresh_overwrites_existing_panels_with_empty_results(spark, empty, out):
    Table(spark, f"{out}/cost_trend_monthly").replace(spark.range(5))
    assert_complete_dashboard(
        spark, jobs.dashboard_refresh(spark, empty, out), empty, out
    )


def test_on_time_rate_excludes_invalid_delivery_dates(spark, source):
    base_shipment = {"shipment_date": "2024-01-10", "estimated_delivery": "2024-01-12"}
    delivery_dates = [
        "2024-01-09",
        "2024-01-10",
        "2024-01-12",
        "2024-01-13",
        "2024-01-11 tbc",
        None,
    ]
    shipments = [
        base_shipment | {"shipment_status": "delivered", "actual_delivery": d}
        for d in delivery_dates
    ]
    rates_df = jobs.on_time_rate_monthly(spark, source(shipments=shipments))
    assert to_tuples(rates_df) == [(date(2024, 1, 1), 3, 2, 1, 66.67)]


def test_utilization_zero_fills_empty_warehouses_and_excludes_all_null_quantities(
    spark, source
):
    folder = source(
        warehouses=[{"capacity_sqft": area} for area in (10, 10, 10, 0, 100_000)],
        products=[{"weight_kg": "0.01"}],
        inventory=records(
            "warehouse_id product_id quantity_on_hand",
            *[
                (2, 1, None),
                (3, 1, 500),
                (3, 1, None),
                (3, 99, 7),
                (4, 1, 1),
                (5, 1, 5_000_001),
            ],
        ),
    )
    utilization_df = jobs.warehouse_utilization(spark, folder)
    assert to_tuples(
        utilization_df,
        "warehouse_id",
        "total_units",
        "weight_per_sqft",
        "utilization_flag",
    ) == [
        (4, 1, None, "Normal"),
        (3, 507, 0.5, "Normal"),
        (5, 5_000_001, 0.5, "Over-utilized"),
        (1, 0, 0.0, "Under-utilized"),
    ]


def test_half_cents_round_away_from_zero(spark, source):
    costs = zip(
        ["2024-01-05", "2024-01-06", "2024-02-01", "2024-02-01"],
        [0.28, 0.29, -1, -1.01],
    )
    folder = source(shipments=records("shipment_date shipment_cost", *costs))
    assert to_tuples(jobs.cost_trend_monthly(spark, folder)) == [
        (date(2024, 1, 1), 2, 0.29, 0.29, Decimal("0.57")),
        (date(2024, 2, 1), 2, -1.01, -1.01, Decimal("-2.01")),
    ]


def test_turnover_is_exact_when_average_stock_is_a_repeating_decimal(spark, source):
    quantities = {1: [8, 0, 0], 2: [1, 0, 0], 3: [1, 0, 0], 4: [-2, 0, 0]}
    folder = source(
        products=[{"product_category": name} for name in ("half", "nil", "nil", "nil")],
        inventory=[
            {"product_id": p, "quantity_on_hand": n}
            for p in quantities
            for n in quantities[p]
        ],
        shipment_items=[{"product_id": 1}, {"product_id": 2}],
    )
    assert to_tuples(jobs.inventory_turnover_by_category(spark, folder)) == [
        ("half", 1, 2.7, 1.0, 0.38),
        ("nil", 3, 0.0, 1.0, None),
    ]


def test_turnover_matches_sql_for_small_fractions(spark, source):
    cases = list(
        enumerate(product(range(-9, 25), [1, 3, 6, 7, 8, 12], [-3, 1, 5]), start=1)
    )
    folder = source(
        products=[{"product_category": str(product_id)} for product_id, _ in cases],
        inventory=[
            {"product_id": product_id, "quantity_on_hand": quantity}
            for product_id, (units, row_count, _) in cases
            for quantity in [units, *[0] * (row_count - 1)]
        ],
        shipment_items=[
            {"product_id": product_id, "quantity": shipped}
            for product_id, (_, _, shipped) in cases
        ],
    )
    job = jobs.inventory_turnover_by_category
    assert_same_as_sql(job(spark, folder), connect_duckdb(folder), equivalent_sql(job))


def test_top_customers_excludes_unknown_ids_and_breaks_ties_by_lowest_id(spark, source):
    orders = [
        {"customer_id": customer_id} for customer_id in [*range(1, 26), 25, 99, 99, 99]
    ]
    top_df = jobs.top_customers_by_orders(
        spark, source(customers=[{}] * 25, customer_orders=orders)
    )
    assert to_tuples(top_df, "customer_id") == [
        (customer_id,) for customer_id in [25, *range(1, 20)]
    ]
