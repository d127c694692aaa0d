"""Re-export all of the library's jobs from a single namespace.

Each job is called as ``job(spark, source, ...)`` and returns a DataFrame. ``source`` is a directory
of tables or a mapping from table names to DataFrames. Jobs that write output take ``output_dir``.
"""

from haulscope.plans.adhoc.statements import query_dashboard_views, run_sql_statements
from haulscope.plans.dashboard.cost import cost_by_carrier_route, cost_trend_monthly
from haulscope.plans.dashboard.customers import (
    order_volume_by_customer_type,
    order_volume_monthly,
    orders_per_customer_percentiles,
    top_customers_by_orders,
)
from haulscope.plans.dashboard.delivery import (
    delay_rate_monthly,
    delay_reasons_by_route,
    delivery_time_by_carrier_route,
    failed_delivery_rate_monthly,
    failed_delivery_reasons,
    on_time_rate_monthly,
)
from haulscope.plans.dashboard.fulfillment import (
    fulfillment_time_by_priority,
    fulfillment_trend_monthly,
)
from haulscope.plans.dashboard.refresh import dashboard_refresh
from haulscope.plans.dashboard.stock import (
    inventory_turnover_by_category,
    stockout_rate_by_category,
    utilization_by_warehouse_type,
    warehouse_utilization,
)
from haulscope.plans.estimates.samples import (
    sampled_quality_rates,
    weighted_shipment_sample,
)
from haulscope.plans.estimates.sketches import (
    approx_active_customers,
    approx_cost_percentiles,
    approx_frequent_products,
)
from haulscope.plans.insights.customers import (
    customer_cohort_retention,
    order_concentration,
)
from haulscope.plans.insights.facts import shipment_fact_table
from haulscope.plans.insights.freight import (
    freight_cost_audit,
    freight_cost_per_order,
    freight_spend_rollup,
)
from haulscope.plans.insights.journeys import (
    daily_in_transit_backlog,
    event_transition_times,
    primary_delay_reason_by_season,
)
from haulscope.plans.insights.products import (
    category_attribute_profile,
    co_shipped_product_pairs,
    product_abc_classes,
)
from haulscope.plans.insights.service import (
    carrier_scorecard,
    expand_claim_units,
    perfect_order_rate,
)
from haulscope.plans.models.delivery import predict_delivery_days, predict_late_delivery
from haulscope.plans.models.forecast import forecast_daily_orders
from haulscope.plans.models.order_law import fit_order_power_law
from haulscope.plans.models.pricing import impute_shipment_cost
from haulscope.plans.models.segments import segment_customers
from haulscope.plans.network.groups import (
    duplicate_customer_clusters,
    order_shipment_groups,
)
from haulscope.plans.network.reach import (
    damaged_product_trace,
    fastest_warehouse_routes,
)
from haulscope.plans.planning.demand import (
    apportion_order_slots,
    seasonal_order_plan,
    warehouse_throughput_shares,
)
from haulscope.plans.planning.departures import match_orders_to_departures
from haulscope.plans.planning.ledger import stock_movement_ledger
from haulscope.plans.planning.replenishment import reorder_list
from haulscope.plans.planning.transit import (
    estimate_transit_dates,
    expected_event_chains,
)
from haulscope.plans.quality.audits import (
    allowed_values_audit,
    dangling_reference_audit,
    schema_constraint_audit,
    text_date_audit,
)
from haulscope.plans.quality.defects import plant_test_defects
from haulscope.plans.quality.fulfillment import order_fulfillment_audit
from haulscope.plans.quality.panels import (
    quality_duplicate_skus,
    quality_impossible_dates,
    quality_missing_events,
    quality_negative_inventory,
    quality_null_rates,
    quality_orphan_products,
    quality_past_requested_dates,
    quality_summary,
    quality_weight_mismatches,
)
from haulscope.plans.quality.profile import profile_source_columns
from haulscope.plans.quality.trend import quality_trend_monthly
from haulscope.plans.quality.validation import (
    validate_quality_checks,
    validate_row_counts,
)
from haulscope.plans.storage.by_month import (
    correct_facts_by_month,
    dashboard_between,
    store_facts_by_month,
)
from haulscope.plans.storage.by_shipment import (
    look_up_shipment,
    store_and_trace_orders,
    trace_orders,
)
from haulscope.plans.storage.compaction import compact_table
from haulscope.plans.storage.peak_days import review_peak_days
from haulscope.plans.synthesis.dataset import generate_test_dataset
from haulscope.plans.synthesis.skew import redraw_order_skew
from haulscope.plans.transfer.csv_export import (
    check_csv_export,
    check_csv_files,
    export_tables_csv,
    list_csv_files,
)
from haulscope.plans.transfer.csv_load import (
    load_and_validate_extract,
    load_csv_full_refresh,
    load_csv_rejected_lines,
    load_csv_table,
    load_inventory_csv,
    load_products_csv,
    restore_tables_from_csv,
)
from haulscope.plans.upkeep.catalogue import (
    fill_product_attributes,
    merge_duplicate_skus,
    recompute_stock_status,
)
from haulscope.plans.upkeep.checked_writes import (
    commit_checked_batches,
    write_checked_table,
)
from haulscope.plans.upkeep.corrections import (
    refresh_corrected_cost_months,
    upsert_shipment_corrections,
)
from haulscope.plans.upkeep.history import shipment_version_history
from haulscope.plans.upkeep.numbering import link_orders_to_shipments, renumber_events
from haulscope.plans.upkeep.shipments import (
    backfill_shipment_weights,
    clean_shipments,
    merge_tracking_status,
)
from haulscope.streaming.corrections import stream_on_time_rate
from haulscope.streaming.csv_feed import stream_csv_shipments
from haulscope.streaming.monitors import stream_daily_delays, stream_orphan_monitor
from haulscope.streaming.scans import (
    stream_dedupe_scans,
    stream_pickup_to_delivery,
    stream_shipment_tracking,
)
from haulscope.streaming.stalls import stream_stalled_shipments

__all__ = [
    "allowed_values_audit",
    "apportion_order_slots",
    "approx_active_customers",
    "approx_cost_percentiles",
    "approx_frequent_products",
    "backfill_shipment_weights",
    "carrier_scorecard",
    "category_attribute_profile",
    "check_csv_export",
    "check_csv_files",
    "clean_shipments",
    "co_shipped_product_pairs",
    "commit_checked_batches",
    "compact_table",
    "correct_facts_by_month",
    "cost_by_carrier_route",
    "cost_trend_monthly",
    "customer_cohort_retention",
    "daily_in_transit_backlog",
    "damaged_product_trace",
    "dangling_reference_audit",
    "dashboard_between",
    "dashboard_refresh",
    "delay_rate_monthly",
    "delay_reasons_by_route",
    "delivery_time_by_carrier_route",
    "duplicate_customer_clusters",
    "estimate_transit_dates",
    "event_transition_times",
    "expand_claim_units",
    "expected_event_chains",
    "export_tables_csv",
    "failed_delivery_rate_monthly",
    "failed_delivery_reasons",
    "fastest_warehouse_routes",
    "fill_product_attributes",
    "fit_order_power_law",
    "forecast_daily_orders",
    "freight_cost_audit",
    "freight_cost_per_order",
    "freight_spend_rollup",
    "fulfillment_time_by_priority",
    "fulfillment_trend_monthly",
    "generate_test_dataset",
    "impute_shipment_cost",
    "inventory_turnover_by_category",
    "link_orders_to_shipments",
    "list_csv_files",
    "load_and_validate_extract",
    "load_csv_full_refresh",
    "load_csv_rejected_lines",
    "load_csv_table",
    "load_inventory_csv",
    "load_products_csv",
    "look_up_shipment",
    "match_orders_to_departures",
    "merge_duplicate_skus",
    "merge_tracking_status",
    "on_time_rate_monthly",
    "order_concentration",
    "order_fulfillment_audit",
    "order_shipment_groups",
    "order_volume_by_customer_type",
    "order_volume_monthly",
    "orders_per_customer_percentiles",
    "perfect_order_rate",
    "plant_test_defects",
    "predict_delivery_days",
    "predict_late_delivery",
    "primary_delay_reason_by_season",
    "product_abc_classes",
    "profile_source_columns",
    "quality_duplicate_skus",
    "quality_impossible_dates",
    "quality_missing_events",
    "quality_negative_inventory",
    "quality_null_rates",
    "quality_orphan_products",
    "quality_past_requested_dates",
    "quality_summary",
    "quality_trend_monthly",
    "quality_weight_mismatches",
    "query_dashboard_views",
    "recompute_stock_status",
    "redraw_order_skew",
    "refresh_corrected_cost_months",
    "renumber_events",
    "reorder_list",
    "restore_tables_from_csv",
    "review_peak_days",
    "run_sql_statements",
    "sampled_quality_rates",
    "schema_constraint_audit",
    "seasonal_order_plan",
    "segment_customers",
    "shipment_fact_table",
    "shipment_version_history",
    "stock_movement_ledger",
    "stockout_rate_by_category",
    "store_and_trace_orders",
    "store_facts_by_month",
    "stream_csv_shipments",
    "stream_daily_delays",
    "stream_dedupe_scans",
    "stream_on_time_rate",
    "stream_orphan_monitor",
    "stream_pickup_to_delivery",
    "stream_shipment_tracking",
    "stream_stalled_shipments",
    "text_date_audit",
    "top_customers_by_orders",
    "trace_orders",
    "upsert_shipment_corrections",
    "utilization_by_warehouse_type",
    "validate_quality_checks",
    "validate_row_counts",
    "warehouse_throughput_shares",
    "warehouse_utilization",
    "weighted_shipment_sample",
    "write_checked_table",
]
