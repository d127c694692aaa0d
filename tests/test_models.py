"""Tests for model accuracy on holdout data and for target leakage."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import expr, least, lit

from haulscope import jobs
from haulscope.session import run_concurrently
from haulscope.sources.catalog import read_source_tables
from tests.support import (
    connect_duckdb,
    read_published,
    get_sample_data_path,
    read_source_rows,
    to_tuples,
)

DELIVERED_SHIPMENT = {
    "shipment_status": "delivered",
    "shipment_date": "2024-05-01",
    "estimated_delivery": "2024-04-28",
    "actual_delivery": "2024-05-03",
}


def get_scored_shipments(source_dir: str) -> list[tuple]:
    """Return (id, promised days, actual days) for each delivered shipment sent in 2024 or later."""
    return connect_duckdb(source_dir).sql("""
        SELECT shipment_id, estimated_delivery - shipment_date AS promised,
               try_cast(actual_delivery AS DATE) - shipment_date AS actual
        FROM shipments
        WHERE shipment_status = 'delivered' AND year(shipment_date) >= 2024
          AND actual_delivery LIKE '____-__-__' AND promised IS NOT NULL AND actual >= 0
        ORDER BY 1
        """).fetchall()


def load_tables_with_overrides(spark, source_dir: str, table_name: str, **overrides):
    tables = read_source_tables(spark, source_dir)
    return tables | {table_name: tables[table_name].withColumns(overrides)}


def test_late_delivery_classifier_meets_auc_threshold(spark, sample, out):
    scores = (
        jobs.predict_late_delivery(spark, sample, out)
        .toPandas()
        .sort_values("shipment_id")
    )
    expected = [
        (key, actual > promised)
        for key, promised, actual in get_scored_shipments(sample)
    ]
    assert list(zip(scores.shipment_id, scores.is_late)) == expected
    assert scores.late_probability.between(0, 1).all()

    late_count = scores.is_late.sum()
    on_time_count = (~scores.is_late).sum()
    auc = (
        scores.late_probability.rank()[scores.is_late].mean() - (late_count + 1) / 2
    ) / on_time_count
    metrics = read_published(spark, out, "late_delivery_quality").first()
    assert auc >= 0.72 and metrics.area_under_roc == pytest.approx(auc, abs=0.005)
    assert len(PipelineModel.load(metrics.model_path).stages) == 2


def test_predicted_days_have_lower_mae_than_promised_days(spark, sample, out):
    scores = sorted(to_tuples(jobs.predict_delivery_days(spark, sample, out)))
    assert [row[:3] for row in scores] == get_scored_shipments(sample)
    _, promised, actual, predicted = np.array(scores).T
    errors = np.abs(predicted - actual).mean(), np.abs(promised - actual).mean()
    assert predicted.min() >= 0 and errors[0] <= 0.92 * errors[1]
    assert read_published(spark, out, "delivery_days_quality").first()[
        1:3
    ] == pytest.approx(errors)


@pytest.mark.parametrize(
    "job", [jobs.predict_late_delivery, jobs.predict_delivery_days]
)
def test_holdout_labels_do_not_leak_into_predictions(spark, awkward, job):
    late_delivery_date = expr(
        "if(year(shipment_date) >= 2024, '2025-01-01', actual_delivery)"
    )
    relabeled_tables = load_tables_with_overrides(
        spark, awkward, "shipments", actual_delivery=late_delivery_date
    )
    before = {row[0]: row[-1] for row in to_tuples(job(spark, awkward))}
    after = {row[0]: row[-1] for row in to_tuples(job(spark, relabeled_tables))}
    assert before and before == pytest.approx(
        {key: after[key] for key in before}, abs=1e-6
    )


def test_imputed_costs_approximate_total_cost_without_leakage(spark, sample, out):
    costs = to_tuples(jobs.impute_shipment_cost(spark, sample, out))
    null_cost_rows = [
        r for r in read_source_rows(sample, "shipments") if r["shipment_cost"] is None
    ]
    expected = {
        r["shipment_id"]: r["total_cost"]
        for r in null_cost_rows
        if (r["total_weight"] or 0) > 0
    }
    assert {key: total_cost for key, _, total_cost in costs} == expected
    errors = [
        abs(cost / float(total_cost) - 1)
        for _, cost, total_cost in costs
        if (total_cost or 0) > 0
    ]
    assert (
        np.mean(np.array(errors) <= 0.12) >= 0.5
        and min(cost for _, cost, _ in costs) > 0
    )
    assert (
        read_published(spark, out, "imputed_costs_quality")
        .first()
        .median_relative_error
        <= 0.12
    )

    masked_tables = load_tables_with_overrides(
        spark, sample, "shipments", total_cost=lit(1), cost_amount=lit(1)
    )
    rerun_costs = dict(
        to_tuples(
            jobs.impute_shipment_cost(spark, masked_tables),
            "shipment_id",
            "predicted_cost",
        )
    )
    assert rerun_costs == pytest.approx({key: cost for key, cost, _ in costs})


def test_models_learn_synthetic_carrier_effect_despite_outliers(spark, source):
    def make_shipment(
        year: int, carrier: str | None, days: int, cost: int | None
    ) -> dict:
        return DELIVERED_SHIPMENT | {
            "carrier": carrier,
            "shipment_date": f"{year}-05-01",
            "estimated_delivery": f"{year}-05-05",
            "actual_delivery": f"{year}-05-0{1 + days}",
            "total_weight": 10,
            "shipment_cost": cost,
        }

    train_rows = [
        make_shipment(2023, "Quick", 3, 60),
        make_shipment(2023, "Slow", 7, 20),
    ] * 50
    train_rows += [
        make_shipment(2023, "Quick", 3, 9_000_000),
        make_shipment(2023, "Slow", 7, -5),
        make_shipment(2023, "", 0, 0),
    ]
    holdout_rows = [
        make_shipment(2024, carrier, 4, None)
        for carrier in ("Quick", "Slow", "New", None)
    ]
    source_dir = source(shipments=train_rows + holdout_rows)
    model_jobs = [
        jobs.predict_late_delivery,
        jobs.predict_delivery_days,
        jobs.impute_shipment_cost,
    ]
    late, days, costs = run_concurrently(
        spark, lambda job: sorted(to_tuples(job(spark, source_dir))), model_jobs
    )

    assert late[0][2] < 0.05 < late[2][2] == late[3][2] < 0.95 < late[1][2]
    assert [row[3] for row in days[:2]] == pytest.approx([3, 7], abs=0.1)
    assert [row[1] for row in costs[:2]] == pytest.approx([60, 20], rel=0.02)
    assert 20 < costs[2][1] == costs[3][1] < 60


def test_models_fit_long_delays_and_promised_times_despite_outlier(spark, source):
    def make_shipment(year: int, promised_days: int, actual_days: int) -> dict:
        shipment_date = date(year, 1, 1)
        day_offsets = {
            "estimated_delivery": promised_days,
            "actual_delivery": actual_days,
        }
        dates = {
            name: str(shipment_date + timedelta(offset))
            for name, offset in day_offsets.items()
        }
        return DELIVERED_SHIPMENT | dates | {"shipment_date": shipment_date}

    actual_by_promised = {5: 65, 40: 38, 90: 200}
    train_rows = [
        make_shipment(2023, *durations) for durations in actual_by_promised.items()
    ] * 100 + [make_shipment(2023, 40, 900_000)]
    source_dir = source(
        shipments=train_rows
        + [make_shipment(2024, promised, 1) for promised in actual_by_promised]
    )
    predicted = to_tuples(
        jobs.predict_delivery_days(spark, source_dir), "promised_days", "predicted_days"
    )
    assert dict(predicted) == pytest.approx(actual_by_promised, abs=0.5)
    late_scores = sorted(to_tuples(jobs.predict_late_delivery(spark, source_dir)))
    assert [round(probability) for _, _, probability in late_scores] == [1, 0, 1]


def test_models_fall_back_to_priors_without_training_data(spark, source):
    source_dir = source(shipments=[DELIVERED_SHIPMENT | {"total_weight": 4}])
    assert to_tuples(jobs.predict_late_delivery(spark, source_dir)) == [
        (1, True, pytest.approx(0.5))
    ]
    assert to_tuples(jobs.predict_delivery_days(spark, source_dir)) == [(1, -3, 2, 0.0)]
    assert to_tuples(jobs.impute_shipment_cost(spark, source_dir)) == [
        (1, pytest.approx(10), None)
    ]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_have_low_inertia_and_match_nearest_centroid(spark, out, scale):
    source_dir = get_sample_data_path(scale)
    rows = sorted(to_tuples(jobs.segment_customers(spark, source_dir, out)))
    expected_rfm = connect_duckdb(source_dir).sql("""
        SELECT customer_id, (SELECT max(order_date) FROM customer_orders) - max(order_date),
               count(*), ifnull(sum(total_amount) FILTER (total_amount > 0), 0)
        FROM customer_orders JOIN customers USING (customer_id)
        GROUP BY 1 ORDER BY 1
        """)
    assert [row[:4] for row in rows] == expected_rfm.fetchall()

    log_rfm = np.log1p(np.array([row[1:4] for row in rows], dtype=float))
    features = (log_rfm - log_rfm.mean(0)) / log_rfm.std(0)
    segments = np.array([row[4] for row in rows])
    assert set(segments) == {0, 1, 2, 3, 4}
    centroids = np.array(
        [features[segments == segment].mean(0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == segments).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(rows)), segments].sum()
        <= 0.35 * (features**2).sum()
    )

    published_centroids = sorted(
        to_tuples(read_published(spark, out, "segment_centres"))
    )
    assert {row[0]: row[1] for row in published_centroids} == Counter(segments)
    assert np.array([row[2:5] for row in published_centroids]) == pytest.approx(
        centroids
    )


def test_well_separated_clusters_become_segments_ordered_by_spend(spark, source):
    orders = [
        {"customer_id": n, "total_amount": 10 ** (n % 5) * (100 + n)}
        for n in range(1, 41)
    ]
    source_dir = source(
        customers=[{}] * 45, customer_orders=[*orders, {"customer_id": 99}]
    )
    segments = dict(
        to_tuples(jobs.segment_customers(spark, source_dir), "customer_id", "segment")
    )
    assert segments == {customer_id: customer_id % 5 for customer_id in range(1, 41)}


def test_customers_with_identical_features_share_one_segment(spark, source):
    source_dir = source(
        customers=[{}] * 3, customer_orders=[{"customer_id": n} for n in (1, 2, 3)]
    )
    assert set(to_tuples(jobs.segment_customers(spark, source_dir), "segment")) == {
        (0,)
    }


def test_forecast_beats_prior_year_mean_without_leakage(spark, out):
    source_dir = get_sample_data_path("sf0.1")
    regions = dict(
        to_tuples(read_source_rows(source_dir, "warehouses"), "warehouse_id", "region")
    )
    columns = ["fulfillment_warehouse_id", "order_date"]
    orders = to_tuples(read_source_rows(source_dir, "customer_orders"), *columns)
    daily_counts = Counter(
        (regions.get(warehouse_id), day) for warehouse_id, day in orders
    )
    prior_year_mean = defaultdict(float)
    for (region, day), count in daily_counts.items():
        prior_year_mean[region] += count / 365 * (day.year == 2023)

    forecast = sorted(to_tuples(jobs.forecast_daily_orders(spark, source_dir, out)))
    assert (
        len({row[:2] for row in forecast})
        == len(forecast)
        == 366 * len(set(regions.values()))
    )
    assert all(
        actual == daily_counts[region, day] for region, day, actual, _ in forecast
    )
    error = sum(abs(predicted - actual) for _, _, actual, predicted in forecast)
    naive_error = sum(
        abs(prior_year_mean[region] - actual) for region, _, actual, _ in forecast
    )
    assert error <= 0.7 * naive_error
    metrics = read_published(spark, out, "order_forecast_quality").first()
    assert metrics == pytest.approx((error, naive_error))

    capped_date = least("order_date", lit(date(2024, 1, 1)))
    masked_tables = load_tables_with_overrides(
        spark, source_dir, "customer_orders", order_date=capped_date
    )
    rerun_df = jobs.forecast_daily_orders(spark, masked_tables)
    assert [row[3] for row in sorted(to_tuples(rerun_df))] == pytest.approx(
        [row[3] for row in forecast]
    )


@pytest.mark.parametrize("stray_day", ["1970-01-01", "2019-01-01", "2020-12-31"])
def test_forecast_is_robust_to_outlier_order_date(spark, out, stray_day):
    tables = read_source_tables(spark, get_sample_data_path("sf0.1"))
    orders_df = tables["customer_orders"]
    warehouse_id = tables["warehouses"].first().warehouse_id
    outlier_columns = {
        "order_date": lit(stray_day).cast("date"),
        "fulfillment_warehouse_id": lit(warehouse_id),
    }
    tables["customer_orders"] = orders_df.union(
        orders_df.limit(1).withColumns(outlier_columns)
    )
    jobs.forecast_daily_orders(spark, tables, out)
    error, naive_error = read_published(spark, out, "order_forecast_quality").first()
    assert error <= 0.5 * naive_error


def test_forecast_extrapolates_weekly_seasonality_and_yearly_trend(spark, source):
    mondays = [date(2022, 1, 3) + timedelta(weeks=week) for week in range(104)]
    order_dates = [day for day in mondays for _ in range(day.year - 2021)]
    orders = [{"order_date": day, "fulfillment_warehouse_id": 1} for day in order_dates]
    source_dir = source(
        warehouses=[{}], customer_orders=[*orders, {"order_date": "1999-01-01"}]
    )
    for _, day, _, predicted in to_tuples(
        jobs.forecast_daily_orders(spark, source_dir)
    ):
        assert predicted == pytest.approx(4 if day.weekday() == 0 else 0, abs=0.05)


@pytest.mark.parametrize("days", [[], ["2023-12-31"], ["2022-03-01", "2023-12-30"]])
def test_sparse_history_yields_bounded_forecast_for_every_region(spark, source, days):
    source_dir = source(
        warehouses=[{"region": "Europe"}, {"region": "Americas"}],
        customer_orders=[
            {"order_date": day, "fulfillment_warehouse_id": 1} for day in days
        ],
    )
    forecast = to_tuples(
        jobs.forecast_daily_orders(spark, source_dir), "region", "predicted_orders"
    )
    assert len(forecast) == 2 * 366
    assert all(
        0 <= predicted <= (5 if region == "Europe" else 0)
        for region, predicted in forecast
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.predict_late_delivery,
        jobs.predict_delivery_days,
        jobs.impute_shipment_cost,
        jobs.segment_customers,
        jobs.forecast_daily_orders,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty).isEmpty()
