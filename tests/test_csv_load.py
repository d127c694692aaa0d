import random
import re
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from haulscope import jobs
from haulscope.equivalent_sql import equivalent_sql
from haulscope.plans.transfer.csv_load import validate_extract, read_extract_lines
from haulscope.schema import BIGINT, DATE, BOOLEAN, INT, SOURCE_TABLES, TIMESTAMP_NTZ
from haulscope.session import using_settings
from haulscope.sources.csv_files import read_csv_folder
from haulscope.sources.csv_records import REJECT_COLUMNS
from tests.plain_csv_loader import LOAD_TIME_PLACEHOLDER, run_reference_load
from tests.support import (
    assert_same_as_sql,
    to_multiset,
    make_csv_lines,
    connect_duckdb,
    get_query_plan,
    read_published,
    stopping_at,
    read_source_rows,
    to_tuples,
    write_tables,
)

# Synthetic field values: a valid value per type, plus malformed and boundary values.
VALID_VALUES = {
    BIGINT: "7",
    INT: "181.0",
    DATE: "2024-02-29",
    TIMESTAMP_NTZ: "2024-03-10 02:30:00",
    BOOLEAN: "True",
}
EDGE_CASE_VALUES = [
    *(
        "",
        '""',
        " ",
        '"',
        '"a"b',
        'a"b',
        '"a""',
        '"a,b"',
        '"a""b"',
        '""""',
        "v2.0",
        "a\nb",
    ),
    *(
        "x" * 9000,
        "-0",
        "007",
        '"12"',
        "+1",
        " 1",
        "1 ",
        "1\n",
        "1.",
        ".5",
        "1.00",
        "181.5",
    ),
    *("-4.0", "1e3", "١٢"),
    *(
        "2147483647",
        "2147483648",
        "-9223372036854775808",
        "9223372036854775808",
        "0" * 60 + "1",
    ),
    *(
        "0.005",
        "-0.005",
        "0.00" + "4" + "9" * 60,
        "999999.994",
        "999999.995",
        "9" * 50,
        "NaN",
    ),
    *(
        "FALSE",
        "t",
        "yes",
        "2023-02-29",
        "0001-01-01",
        "2024-1-1",
        "2024-01-01 24:00:00",
    ),
    *("😀" * 20, "é" * 21, '"' + '""' * 5000 + '"'),
]


def generate_fuzzed_lines() -> list[dict]:
    rng = random.Random(3)
    lines = make_csv_lines(1, "Products", "product_id", "1")
    for table in SOURCE_TABLES.values():
        for variant in range(7):
            fields = rng.sample(table.fields, len(table.fields))
            if variant == 1:
                fields = [field for field in fields if not field.default]
            if variant == 2:
                fields = fields[1:]
            header_styles = [
                str,
                str.upper,
                ' "{}" '.format,
                lambda name: name.title().replace("_", ""),
            ]
            header = ",".join(rng.choice(header_styles)(field.name) for field in fields)
            header += {3: ",legacy", 4: f",{table.key}"}.get(variant, "")
            records = ["", header, "1," * 30]
            for _ in range(5 if variant in (3, 4, 5) else 150):
                values = [
                    (
                        str(rng.randrange(150))
                        if f.name == table.key
                        else VALID_VALUES.get(f.type, "1.5")
                    )
                    for f in fields
                ]
                for _ in range(rng.choice([0, 1, 1, 1, 2])):
                    values[rng.randrange(len(values))] = rng.choice(EDGE_CASE_VALUES)
                records.append(",".join(values))
            file_lines = make_csv_lines(len(lines), table.name, header, *records)
            lines += file_lines[1:] if variant == 5 else file_lines
    lines += rng.sample(lines, 300)
    rng.shuffle(lines)
    return lines


def mask_load_time(df) -> list[dict]:
    cutoff = datetime.now() - timedelta(days=2)
    return [
        {
            k: LOAD_TIME_PLACEHOLDER if k == "created_at" and v and v > cutoff else v
            for k, v in row.items()
        }
        for row in df.toArrow().to_pylist()
    ]


def assert_full_load(spark, folder: str, out: str) -> None:
    lines = read_source_rows(folder, "csv_lines")
    expected = run_reference_load(lines)
    summary = {
        row[0]: row[1:]
        for row in to_tuples(jobs.load_csv_full_refresh(spark, folder, out))
    }

    assert to_multiset(read_published(spark, out, "rejected_lines")) == to_multiset(
        expected.rejected, *REJECT_COLUMNS
    )
    for name in SOURCE_TABLES:
        assert to_multiset(
            mask_load_time(read_published(spark, out, name))
        ) == to_multiset(expected.rows(name)), name
        file_count = len(
            {line["file_id"] for line in lines if line["table_name"] == name}
        )
        loaded_count = len(expected.rows(name))
        rejected_count = sum(line["table_name"] == name for line in expected.rejected)
        status = "loaded" if file_count else "skipped"
        assert summary[name] == (
            file_count,
            loaded_count + rejected_count,
            loaded_count,
            rejected_count,
            status,
        )
    total = summary.pop("TOTAL")
    assert list(total[:4]) == [
        sum(row[i] for row in summary.values()) for i in range(4)
    ]


def test_full_load_of_sample_extract(spark, sample, out):
    assert_full_load(spark, sample, out)


def test_full_load_of_corrupted_lines(cluster_like, source, out):
    assert_full_load(cluster_like, source(csv_lines=generate_fuzzed_lines()), out)


def test_full_load_truncates_table_without_input_files(spark, sample, empty, out):
    assert jobs.load_inventory_csv(spark, sample, out).count() > 0
    assert_full_load(spark, empty, out)


@pytest.mark.parametrize(
    ("job", "name"),
    [(jobs.load_inventory_csv, "inventory"), (jobs.load_products_csv, "products")],
)
def test_single_table_load_matches_reference(spark, sample, out, job, name):
    expected = run_reference_load(
        [r for r in read_source_rows(sample, "csv_lines") if r["table_name"] == name]
    )
    loaded_df = job(spark, sample, out)
    assert loaded_df.schema == SOURCE_TABLES[name].struct
    assert to_multiset(mask_load_time(loaded_df)) == to_multiset(expected.rows(name))
    rejected_df = read_published(spark, out, f"{name}_rejected_lines")
    assert to_multiset(rejected_df) == to_multiset(expected.rejected, *REJECT_COLUMNS)


def test_reports_first_applicable_rejection_reason(spark, source):
    long_sku = "S" * 21
    lines = make_csv_lines(
        5,
        "products",
        "product_id,sku,product_name,productCategory,weightKg",
        f"x,{long_sku},,tools",
        f"x,{long_sku},,tools,1",
        f"1,{long_sku},,tools,1",
        "1,S,,tools,1",
        '1,S,"",tools,1',
        "1.0,T,Saw,tools,1",
    ) + make_csv_lines(6, "products", "product_id,colour", "2,red")
    rejected_df = jobs.load_csv_rejected_lines(spark, source(csv_lines=lines + lines))
    assert sorted(to_tuples(rejected_df, "file_id", "line_no", "reason")) == [
        (5, 2, "bad_shape"),
        (5, 3, "bad_value"),
        (5, 4, "too_long"),
        (5, 5, "missing_required"),
        (5, 7, "duplicate_key"),
        (6, 2, "bad_header"),
    ]


@pytest.mark.parametrize(
    ("second_key", "losers"), [(2, []), (1, [(1, 3, "duplicate_key")])]
)
def test_rescans_only_tables_with_duplicate_keys(spark, source, second_key, losers):
    inventory_header = "inventory_id,warehouse_id,product_id"
    order_shipments_header = "order_shipment_id,order_id,shipment_id"
    lines = make_csv_lines(
        1, "inventory", inventory_header, "1,1,1", f"{second_key},1,1"
    )
    lines += make_csv_lines(
        2, "order_shipments", order_shipments_header, "1,1,1", "1,x,1"
    )
    rejected_df = validate_extract(
        read_extract_lines(spark, source(csv_lines=lines + lines)),
        SOURCE_TABLES.values(),
    ).rejected
    actual = sorted(to_tuples(rejected_df, "file_id", "line_no", "reason"))
    assert actual == [*losers, (2, 3, "bad_value")]
    scans = re.findall(
        r"csv_lines.parquet\]\nPushedFilters: (.*)", get_query_plan(rejected_df)
    )
    assert bool(scans) == bool(losers)
    assert all("EqualTo(table_name,inventory)" in filters for filters in scans)


def test_coerces_float_formatted_integers_and_preserves_strings(spark, source):
    header = "supplierID,product_id,sku,product_name,product_category,unitCost"
    lines = make_csv_lines(
        1, "products", header, '181.0,-4.0,3.0,"Drill v2.0, 12""",tools,-2.675'
    )
    loaded_df = jobs.load_products_csv(spark, source(csv_lines=lines))
    assert to_tuples(
        loaded_df, "supplier_id", "product_id", "sku", "product_name", "unit_cost"
    ) == [(181, -4, "3.0", 'Drill v2.0, 12"', Decimal("-2.68"))]


def test_created_at_defaults_to_load_time_only_when_column_is_missing(spark, source):
    header = "product_id,sku,product_name,product_category"
    load_time = datetime(2025, 1, 2, 12)
    lines = make_csv_lines(1, "products", header, "1,A,Saw,tools")
    lines += make_csv_lines(2, "products", f"{header},created_at", "2,B,Axe,tools,")
    loaded_df = jobs.load_products_csv(
        spark, source(csv_lines=lines), load_time=load_time
    )
    assert sorted(to_tuples(loaded_df, "product_id", "created_at")) == [
        (1, load_time),
        (2, None),
    ]


def test_load_and_validate_recovers_after_interruption(spark, sample, out, tmp_path):
    with stopping_at("shipment_items"):
        jobs.load_and_validate_extract(spark, sample, out)
    with pytest.raises(FileNotFoundError):
        read_published(spark, out, "quality_report")

    report_df = jobs.load_and_validate_extract(spark, sample, out)
    expected = run_reference_load(read_source_rows(sample, "csv_lines"))
    tables = {name: expected.rows(name) for name in SOURCE_TABLES}
    tables["products"] = [row | {"created_at": None} for row in tables["products"]]
    connection = connect_duckdb(write_tables(tmp_path / "expected", **tables))
    assert_same_as_sql(
        report_df, connection, equivalent_sql(jobs.validate_quality_checks)
    )
    row_counts_df = read_published(spark, out, "row_counts")
    assert_same_as_sql(
        row_counts_df, connection, equivalent_sql(jobs.validate_row_counts)
    )


def test_preserves_line_numbers_across_file_splits(spark, tmp_path):
    files = {
        "inventory/a.csv": [f"first {i}" for i in range(900)],
        "inventory/b.csv": ["only a header"],
        "orders.csv": ["é" * (i % 7) for i in range(1, 700)],
    }
    (tmp_path / "inventory").mkdir()
    for name, lines in files.items():
        (tmp_path / name).write_bytes("".join(f"{line}\r\n" for line in lines).encode())
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        actual = to_multiset(read_csv_folder(spark, str(tmp_path)))
    tables = ["inventory", "inventory", "customer_orders"]
    assert actual == to_multiset(
        line
        for file_id, (table, lines) in enumerate(zip(tables, files.values()), start=1)
        for line in make_csv_lines(file_id, table, *lines)
    )


def test_full_load_raises_when_no_input_files_exist(spark, tmp_path, out):
    with pytest.raises(FileNotFoundError):
        jobs.load_csv_full_refresh(spark, str(tmp_path / "mistyped"), out)
