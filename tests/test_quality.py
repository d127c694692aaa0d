from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import desc

from haulscope import jobs
from haulscope.plans.quality import measures
from haulscope.plans.quality.measures import take_measures
from haulscope.plans.quality.panels import IMPOSSIBLE_DATES
from haulscope.plans.quality.validation import QualityCheck
from haulscope.schema import SOURCE_TABLES
from haulscope.sources.catalog import read_source_tables
from tests.support import (
    to_multiset,
    read_published,
    records,
    read_source_rows,
    to_tuples,
)

DEFECTS = {
    "null_carrier": ("shipments", "carrier", 40),
    "impossible_date": ("shipments", "actual_delivery", 50),
    "orphan_product": ("shipment_items", "product_id", 90),
    "duplicate_sku": ("products", "sku", 5),
}


@pytest.mark.parametrize(
    ("upper_end", "expected"),
    [(25, (2, 2, "ALL CHECKS PASSED")), (24.99, (1, 2, "1 CHECK(S) FAILED"))],
)
def test_thresholds_are_inclusive_and_failed_checks_do_not_raise(
    spark, source, out, upper_end, expected
):
    source_dir = source(
        shipments=[{"carrier": name} for name in (None, "", "unknown", "Zephmarq")]
    )
    metric = measures.null_rate_metric("shipments", "carrier")
    checks = [
        QualityCheck("enough", metric, 25, 100),
        QualityCheck("few", metric, 0, upper_end),
    ]
    jobs.validate_quality_checks(spark, source_dir, out, checks)
    assert to_tuples(read_published(spark, out, "quality_verdict")) == [expected]


def test_panels_and_validation_count_duplicates_and_weight_mismatches_differently(
    spark, source
):
    source_dir = source(
        products=[{"sku": sku, "weight_kg": 100} for sku in ("A", "A", "A", "a")],
        shipments=[{"total_weight": kg} for kg in (101, "101.01", 115, "115.01", 5)],
        shipment_items=records(
            "shipment_id quantity", (1, 1), (2, 1), (3, 1), (4, 1), (5, 0)
        ),
    )
    assert to_tuples(jobs.quality_duplicate_skus(spark, source_dir))[0][1:4] == (
        4,
        2,
        50.0,
    )
    assert to_tuples(jobs.quality_weight_mismatches(spark, source_dir))[0][1:4] == (
        5,
        1,
        20.0,
    )
    report = {
        row[0]: row[1:3]
        for row in to_tuples(jobs.validate_quality_checks(spark, source_dir))
    }
    assert (report["duplicate_skus"], report["weight_mismatches"]) == ((1, 2), (3, 4))


def test_audit_counts_unique_required_and_max_length_violations(spark, source):
    products = records(
        "product_id sku", (1, "é" * 20), (1, "é" * 21), (1, None), (None, "B")
    )
    audit_df = jobs.schema_constraint_audit(spark, source(products=products))
    assert sorted(row for row in to_tuples(audit_df) if row[-1]) == [
        ("products", "product_id", "required", 4, 1),
        ("products", "product_id", "unique", 3, 2),
        ("products", "sku", "max_length", 3, 1),
        ("products", "sku", "required", 4, 1),
    ]


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_defect_injection_has_exact_counts_and_changes_nothing_else(
    spark, request, out, data
):
    source_dir = request.getfixturevalue(data)
    change_log = to_tuples(jobs.plant_test_defects(spark, source_dir, out))
    tables = {
        name: {
            row[SOURCE_TABLES[name].key]: row
            for row in read_source_rows(source_dir, name)
        }
        for name in ("shipments", "shipment_items", "products")
    }
    shipments, items, products = tables.values()
    eligible_keys = {
        "null_carrier": [
            key for key, row in shipments.items() if row["carrier"] is not None
        ],
        "impossible_date": list(shipments),
        "orphan_product": [
            key for key, row in items.items() if row["product_id"] in products
        ],
        "duplicate_sku": list(products),
    }
    sampled_keys = {
        name: {key for defect, key, _, _ in change_log if defect == name}
        for name in DEFECTS
    }
    for name, (_, _, per_mille) in DEFECTS.items():
        keys, rate = sorted(eligible_keys[name]), per_mille / 1000
        assert len(sampled_keys[name]) == len(
            keys
        ) * per_mille // 1000 and sampled_keys[name] <= set(keys)
        decile_counts = Counter(
            n * 10 // len(keys)
            for n, key in enumerate(keys)
            if key in sampled_keys[name]
        )
        expected_count = len(keys) / 10 * rate
        assert all(
            abs(decile_counts[n] - expected_count)
            <= 5 * (expected_count * (1 - rate)) ** 0.5 + 3
            for n in range(10)
        )

    unchanged_skus = {
        row["sku"]
        for key, row in products.items()
        if key not in sampled_keys["duplicate_sku"]
    }
    for defect, key, old_value, new_value in change_log:
        table, column, _ = DEFECTS[defect]
        row = tables[table][key]
        assert (
            new_value
            != old_value
            == (None if row[column] is None else str(row[column]))
        )
        if defect == "impossible_date":
            assert 1 <= (row["shipment_date"] - date.fromisoformat(new_value)).days <= 9
        elif defect == "orphan_product":
            new_value = int(new_value)
            assert 1 <= new_value - max(products) <= 4999
        else:
            assert (
                new_value is None
                if defect == "null_carrier"
                else new_value in unchanged_skus
            )
        row[column] = new_value
    for name, rows in tables.items():
        assert to_multiset(
            read_published(spark, out, f"test_copies/{name}")
        ) == to_multiset(rows.values())


def test_defect_injection_is_independent_of_row_order(spark, awkward):
    reordered_tables = {
        name: df.repartition(3).sortWithinPartitions(desc(df.columns[0]))
        for name, df in read_source_tables(spark, awkward).items()
    }
    expected = to_multiset(jobs.plant_test_defects(spark, awkward))
    assert to_multiset(jobs.plant_test_defects(spark, reordered_tables)) == expected


def test_quality_metrics_detect_injected_defects(spark, sample, out):
    injected_counts = Counter(
        row[0] for row in to_tuples(jobs.plant_test_defects(spark, sample, out))
    )
    metrics_by_defect = {
        "null_carrier": measures.null_rate_metric("shipments", "carrier"),
        "impossible_date": IMPOSSIBLE_DATES.measure,
        "orphan_product": measures.ORPHAN_ITEMS,
        "duplicate_sku": measures.DUPLICATE_SKU_PRODUCTS,
    }
    before, after = (
        dict(
            to_tuples(
                take_measures(spark, source_dir, *metrics_by_defect.values()),
                "measure",
                "bad_count",
            )
        )
        for source_dir in (sample, f"{out}/test_copies")
    )
    deltas = {
        defect: after[metric.name] - before[metric.name]
        for defect, metric in metrics_by_defect.items()
    }
    # Some shipments already had an impossible date before injection.
    assert (
        0.9
        < deltas.pop("impossible_date") / injected_counts.pop("impossible_date")
        <= 1
    )
    assert deltas == injected_counts


def test_no_defects_are_injected_into_empty_tables(spark, empty):
    assert jobs.plant_test_defects(spark, empty).isEmpty()


def test_duplicate_sku_is_injected_when_only_one_product_has_a_different_sku(
    spark, source
):
    def inject_defects(distinct_sku_product_id: int) -> list[tuple]:
        source_dir = source(
            products=[
                {"sku": "B" if n == distinct_sku_product_id else "A"}
                for n in range(1, 401)
            ]
        )
        return to_tuples(
            jobs.plant_test_defects(spark, source_dir),
            "row_id",
            "old_value",
            "new_value",
        )

    first_sampled_id = inject_defects(1)[0][0]
    assert [change[1:] for change in inject_defects(first_sampled_id)] == [
        ("A", "B")
    ] * 2
    assert inject_defects(0) == []
