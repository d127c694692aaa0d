import csv
import re
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException

from haulscope import jobs
from haulscope.schema import SOURCE_TABLES
from haulscope.sources import csv_output
from haulscope.sources.csv_files import read_csv_table
from haulscope.sources.csv_folders import CsvFolder
from haulscope.sources.csv_output import write_csv_table, write_csv_tables
from tests.support import (
    to_multiset,
    make_csv_lines,
    make_df,
    get_query_plan,
    read_published,
    get_sample_data_path,
    read_source_rows,
    to_tuples,
)


def read_exported_records(folder: str) -> list[dict]:
    records = []
    for file in sorted(Path(folder).glob("*.csv")):
        with file.open(newline="", encoding="utf-8") as lines:
            records += csv.DictReader(lines)
    return records


def test_export_rerun_round_trips_every_table(spark, sample, awkward, out):
    jobs.export_tables_csv(spark, sample, out)
    jobs.export_tables_csv(spark, awkward, out)
    folder = CsvFolder(spark, f"{out}/csv")
    for name, table in SOURCE_TABLES.items():
        exported_df = read_csv_table(folder, table)
        assert to_multiset(exported_df) == to_multiset(read_source_rows(awkward, name))
    total_rows = sum(len(read_source_rows(awkward, name)) for name in SOURCE_TABLES)
    assert to_tuples(read_published(spark, out, "export_total")) == [(total_rows,)]
    assert {folder.name for folder in Path(out, "csv").iterdir()} == set(SOURCE_TABLES)
    names = to_tuples(read_exported_records(f"{out}/csv/customers"), "customer_name")
    assert names == to_tuples(read_source_rows(awkward, "customers"), "customer_name")


def test_export_round_trips_through_full_refresh(spark, out, tmp_path):
    original = get_sample_data_path("sf0.001")
    reloaded = str(tmp_path / "reloaded")
    jobs.export_tables_csv(spark, original, out)
    jobs.load_csv_full_refresh(spark, f"{out}/csv", reloaded)
    for name in SOURCE_TABLES:
        assert to_multiset(read_published(spark, reloaded, name)) == to_multiset(
            read_source_rows(original, name)
        ), name


def test_restore_round_trips_multiline_records(spark, awkward, out, monkeypatch):
    monkeypatch.setattr("haulscope.sources.csv_spans.LINES_PER_CHUNK", 3)
    jobs.export_tables_csv(spark, awkward, out)
    jobs.restore_tables_from_csv(spark, f"{out}/csv", out, max_record_lines=4)
    for name in SOURCE_TABLES:
        rows = read_source_rows(awkward, name)
        valid_rows = (row for row in rows if len(row.get("product_name", "")) <= 150)
        assert to_multiset(read_published(spark, out, name)) == to_multiset(
            valid_rows
        ), name
    assert set(to_tuples(read_published(spark, out, "rejected_lines"), "reason")) == {
        ("too_long",)
    }


@pytest.mark.parametrize("chunk", [1, 100])
def test_restore_rejects_invalid_records_in_full(
    spark, tmp_path, out, monkeypatch, chunk
):
    # The third and fourth records are deliberately malformed.
    records = [
        "SKU,productId,product_name,product_category,created_at",
        'a,1,"one\r\n\n""two"",\n","x\ny",2024-01-01 00:00:00.25',
        '"' + "long\n" * 9 + '",2,n,c,',
        'b,3,5" nail,c,',
        'c,4,"",c,',
    ]
    monkeypatch.setattr("haulscope.sources.csv_spans.LINES_PER_CHUNK", chunk)
    (tmp_path / "products.csv").write_bytes("\r\n".join(records).encode())
    report = to_tuples(jobs.restore_tables_from_csv(spark, str(tmp_path), out))
    assert len(report) == 9 and ("products", 2, 2, 9, 19, 1) in report
    assert sorted(
        to_tuples(read_published(spark, out, "products"), "product_name", "created_at")
    ) == [
        ("", None),
        ('one\r\n\n"two",\n', datetime(2024, 1, 1, microsecond=250_000)),
    ]
    rejected = to_tuples(
        read_published(spark, out, "rejected_lines"), "line_text", "reason"
    )
    assert sorted(rejected) == [(records[2], "too_long"), (records[3], "bad_shape")]


def test_carriage_return_in_field_is_not_a_line_terminator(spark, tmp_path):
    text = 'product_id,sku,product_name,product_category\r\n1,a,"x\ry",c\r\n'
    (tmp_path / "products.csv").write_bytes(text.encode())
    loaded_df = jobs.load_products_csv(spark, str(tmp_path))
    assert to_tuples(loaded_df, "product_name", "product_category") == [("x\ry", "c")]


@pytest.mark.parametrize("first_schemes", [csv_output.ARROW_SCHEMES, {}])
def test_files_have_header_and_respect_record_limit_across_reruns(
    spark, out, first_schemes
):
    out += "/a folder of é"
    with patch.object(csv_output, "ARROW_SCHEMES", first_schemes):
        write_csv_table(spark.range(0, 200_001, numPartitions=1), out)
    contents = [file.read_bytes() for file in Path(out).glob("*.csv")]
    assert sorted(text.count(b"\n") - 1 for text in contents) == [1, 100_000, 100_000]
    assert all(text.startswith(b"id\n") and b"\r" not in text for text in contents)

    Path(out, "notes.txt").write_text("not the export's")
    write_csv_table(spark.range(7, 8, numPartitions=1), out)
    assert (
        read_exported_records(out) == [{"id": "7"}] and Path(out, "notes.txt").exists()
    )
    assert to_tuples(spark.read.csv(f"{out}/*.csv", header=True)) == [("7",)]


def test_driver_py4j_calls_do_not_scale_with_file_count(spark, out, monkeypatch):
    client = spark.sparkContext._gateway._gateway_client
    call_counts = {}
    for records_per_file in (100, 1):
        monkeypatch.setattr(csv_output, "RECORDS_PER_FILE", records_per_file)
        with patch.object(
            client, "send_command", wraps=client.send_command
        ) as send_spy:
            write_csv_table(
                spark.range(0, 300, numPartitions=3), f"{out}/{records_per_file}"
            )
        call_counts[records_per_file] = sum(
            call.args[0].startswith("c\n") for call in send_spy.mock_calls
        )
    assert (
        len(list(Path(out, "1").glob("*.csv"))) == 300
        and call_counts[1] < call_counts[100] + 50
    )
    assert read_exported_records(f"{out}/1") == [{"id": str(i)} for i in range(300)]


def test_multi_table_write_shares_one_staging_scan_and_one_join(spark, out):
    tables = {f"{out}/{i}": spark.range(i, numPartitions=1) for i in range(4)}
    with patch.object(csv_output, "_move_in_tasks") as mock_move:
        write_csv_tables(spark, tables)
    operators = re.findall(
        r"^\(\d+\) (\w+)", get_query_plan(*mock_move.call_args.args), re.MULTILINE
    )
    assert operators.count("Exchange") == 2 and operators.count("Scan") == 1 + len(
        tables
    )


@pytest.mark.parametrize("schemes", [csv_output.ARROW_SCHEMES, {}])
def test_multi_table_write_keeps_rows_and_headers_separate(spark, out, schemes):
    edge_case_df = make_df(
        spark, "id long, note string", [(1, "a"), (1, "a"), (None, ""), (2, None)]
    )
    shrunk_dir, emptied_dir, new_dir = (
        f"{out}/{parent}/table" for parent in ("a=1", "b é", "c")
    )
    ids_df = spark.range(3, numPartitions=3)
    with patch.object(csv_output, "ARROW_SCHEMES", schemes):
        write_csv_tables(
            spark, {shrunk_dir: edge_case_df.repartition(4), emptied_dir: ids_df}
        )
        write_csv_tables(
            spark,
            {
                shrunk_dir: edge_case_df.coalesce(1),
                emptied_dir: ids_df.limit(0),
                new_dir: ids_df,
            },
        )

    def read_file_contents(folder: str) -> list[str]:
        return [file.read_text() for file in sorted(Path(folder).glob("*.csv"))]

    first, *rest = read_file_contents(shrunk_dir)
    assert first == 'id,note\n1,a\n1,a\n,""\n2,\n' and set(rest) == {"id,note\n"}
    assert read_file_contents(emptied_dir) == ["id\n"] * 3
    assert read_file_contents(new_dir) == ["id\n0\n", "id\n1\n", "id\n2\n"]


def test_file_moves_are_idempotent_on_task_retry(spark, out, monkeypatch):
    original_move = csv_output._move_in_tasks

    def move_twice(moves_df):
        materialized_df = spark.createDataFrame(moves_df.toArrow())
        original_move(materialized_df.limit(2))
        original_move(materialized_df)

    monkeypatch.setattr(csv_output, "_move_in_tasks", move_twice)
    write_csv_table(spark.range(0, 4, numPartitions=4), out)
    assert read_exported_records(out) == [{"id": str(i)} for i in range(4)]


def test_interrupted_export_is_unfinished_until_rerun(spark, source, out):
    products_df = spark.read.parquet(f"{source(products=[{}] * 4)}/products.parquet")
    failing_df = products_df.filter("if(product_id = 4, raise_error('stop'), true)")

    def get_statuses() -> set[str]:
        checks = (jobs.check_csv_export, jobs.check_csv_files)
        reports = (check(spark, out, {"products": 4}) for check in checks)
        return {
            report_df.filter("table_name = 'products'").first().status
            for report_df in reports
        }

    with pytest.raises(PySparkException, match="stop"):
        write_csv_table(failing_df, f"{out}/products")
    assert get_statuses() == {"UNFINISHED"}

    write_csv_table(products_df, f"{out}/products")
    with pytest.raises(PySparkException, match="stop"):
        write_csv_table(failing_df, f"{out}/products")
    assert get_statuses() == {"OK"}

    with patch.object(csv_output, "_move_in_tasks", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            write_csv_table(products_df, f"{out}/products")
    assert get_statuses() == {"UNFINISHED"}
    with pytest.raises(ValueError, match="products .* is unfinished"):
        jobs.restore_tables_from_csv(spark, out)


def test_export_check_reports_ok_low_or_missing(spark, source, out):
    folder = source(products=[{}] * 95, customers=[{}] * 94)
    for name in ("products", "customers"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.csv(
            f"{out}/{name}", header=True
        )
    report_df = jobs.check_csv_export(spark, out, dict.fromkeys(SOURCE_TABLES, 100))
    expected = dict.fromkeys(SOURCE_TABLES, "MISSING") | {
        "products": "OK",
        "customers": "LOW",
    }
    assert dict(to_tuples(report_df, "table_name", "status")) == expected


def test_file_check_counts_match_for_raw_files_and_csv_lines_table(
    spark, source, tmp_path
):
    files = {"products.csv": ["h", *["x"] * 18, ""]}
    files |= {"inventory/a.csv": ["h"], "inventory/b.csv": ["h", '"']}
    (tmp_path / "inventory").mkdir()
    lines = make_csv_lines(9, "Products", "h", "x")
    for file_id, (path, file_lines) in enumerate(files.items()):
        (tmp_path / path).write_text("\n".join(file_lines) + "\n")
        lines += 2 * make_csv_lines(
            file_id, path.removesuffix(".csv").partition("/")[0], *file_lines
        )
    expected = {name: (0, 0, 20, "MISSING") for name in SOURCE_TABLES}
    expected |= {"products": (1, 19, 20, "OK"), "inventory": (2, 1, 20, "LOW")}
    for folder in (str(tmp_path), source(csv_lines=lines)):
        report = to_tuples(
            jobs.check_csv_files(spark, folder, dict.fromkeys(SOURCE_TABLES, 20))
        )
        assert {row[0]: row[1:] for row in report} == expected | {
            "TOTAL": (3, 20, 180, None)
        }
    missing_report_df = jobs.check_csv_files(spark, f"{tmp_path}/nowhere")
    assert to_multiset(missing_report_df, "status") == {("MISSING",): 9, (None,): 1}
