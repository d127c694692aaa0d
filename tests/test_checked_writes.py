from collections import Counter, defaultdict
from pathlib import Path

import pytest

from haulscope import jobs
from haulscope.schema import SHIPMENTS
from haulscope.sources.catalog import read_table
from haulscope.sources.integrity import IntegrityError, validate_and_replace
from haulscope.sources.published import Table
from tests.support import (
    to_multiset,
    read_published,
    records,
    stopping_at,
    read_source_rows,
    to_tuples,
)


def apply_reference_corrections(
    source_dir: str,
) -> tuple[list[dict], dict[int, list[str]]]:
    """Return the resulting shipments and the rules violated by each row of a rejected batch."""
    shipments = {
        row["shipment_id"]: row for row in read_source_rows(source_dir, "shipments")
    }
    batches, rejected = defaultdict(list), {}
    for row in read_source_rows(source_dir, "staged_shipments"):
        batches[row["batch_id"]].append(row)
    for _, rows in sorted(batches.items()):
        key_counts = Counter(row["shipment_id"] for row in rows)
        violations = {}
        for row in rows:
            values = [(field, row[field.name]) for field in SHIPMENTS.fields]
            violations[row["staged_row_id"]] = [
                *(
                    f"required:{f.name}"
                    for f, value in values
                    if f.required and value is None
                ),
                *(
                    f"max_length:{f.name}"
                    for f, v in values
                    if f.limit and len(v or "") > f.limit
                ),
                *["unique:shipment_id"]
                * (values[0][1] is not None and key_counts[values[0][1]] > 1),
            ]
        if any(violations.values()):
            rejected |= violations
        else:
            shipments |= {row["shipment_id"]: row for row in rows}
    return list(shipments.values()), rejected


def test_batch_commits_match_sequential_reference_after_failure_and_rerun(
    spark, awkward, out
):
    expected_shipments, expected_rejected = apply_reference_corrections(awkward)
    Table(spark, f"{out}/shipments").replace(read_table(spark, awkward, "shipments"))
    Table(spark, f"{out}/staged_shipments").replace(
        read_table(spark, awkward, "staged_shipments")
    )
    with stopping_at("shipments"):
        jobs.commit_checked_batches(spark, out, out)
    assert to_multiset(read_published(spark, out, "shipments")) == to_multiset(
        read_source_rows(awkward, "shipments")
    )
    for _ in range(2):
        jobs.commit_checked_batches(spark, out, out)
        assert to_multiset(read_published(spark, out, "shipments")) == to_multiset(
            expected_shipments, *SHIPMENTS.columns
        )
        actual_rejected = to_tuples(
            read_published(spark, out, "refused_shipments"),
            "staged_row_id",
            "broken_rules",
        )
        assert sorted(actual_rejected) == sorted(expected_rejected.items())


@pytest.mark.parametrize(
    ("mode", "offered", "outcome"),
    [
        ("upsert", [(2, "😀" * 20), (3, "c")], [(1, "a"), (2, "😀" * 20), (3, "c")]),
        ("insert", [(3, "c")], [(1, "a"), (2, "b"), (3, "c")]),
        ("replace", [], []),
        ("insert", [(2, "c")], {"unique:product_id": 2}),
        (
            "upsert",
            [(3, "c"), (3, "c" * 21)],
            {"unique:product_id": 2, "max_length:sku": 1},
        ),
        (
            "replace",
            [(None, None), (None, "c")],
            {"required:product_id": 2, "required:sku": 1},
        ),
    ],
)
def test_validated_write_is_atomic(spark, source, out, mode, offered, outcome):
    def write_products(rows: list[tuple], mode: str) -> None:
        source_dir = source(products=records("product_id sku", *rows))
        jobs.write_checked_table(
            spark, source_dir, out, table_name="products", mode=mode
        )

    write_products(before := [(1, "a"), (2, "b")], "insert")
    if isinstance(outcome, dict):
        with pytest.raises(IntegrityError) as exc_info:
            write_products(offered, mode)
        assert exc_info.value.violations == outcome
        assert Table(spark, f"{out}/products").unused_folders() == []
    else:
        write_products(offered, mode)
    after = sorted(
        to_tuples(read_published(spark, out, "products"), "product_id", "sku")
    )
    assert after == (before if isinstance(outcome, dict) else outcome)


def test_row_level_validation_adds_no_extra_scan(spark, awkward, out):
    shipments_df = read_table(spark, awkward, "shipments")
    sc = spark.sparkContext
    sc.setJobGroup(out, "a guarded write")
    try:
        validate_and_replace(
            Table(spark, out), shipments_df, SHIPMENTS, has_unique_keys=True
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup(out)) == 1


@pytest.mark.parametrize("fault", [{"shipment_date": None}, {"carrier": "x" * 31}])
def test_upsert_with_invalid_correction_leaves_table_unchanged(spark, source, fault):
    source_dir = source(shipments=[{"carrier": "old"}], shipment_corrections=[fault])
    with pytest.raises(IntegrityError, match=next(iter(fault))):
        jobs.upsert_shipment_corrections(spark, source_dir, source_dir)
    assert to_tuples(read_table(spark, source_dir, "shipments"), "carrier") == [
        ("old",)
    ]
    assert not Path(source_dir, "applied_corrections", "_versions").exists()


def test_stream_quarantines_invalid_corrections_and_continues(spark, source, out):
    corrections = records("shipment_id carrier", (1, "x" * 31), (2, "new"))
    source_dir = source(
        shipments=[{"carrier": "old"}] * 2, shipment_corrections=corrections
    )
    jobs.stream_on_time_rate(spark, source_dir, out)
    current_df = read_published(spark, out, "current_shipments")
    assert sorted(to_tuples(current_df, "shipment_id", "carrier")) == [
        (1, "old"),
        (2, "new"),
    ]
    rejected_df = read_published(spark, out, "refused_corrections")
    assert to_tuples(rejected_df, "shipment_id", "broken_rules") == [
        (1, ["max_length:carrier"])
    ]
