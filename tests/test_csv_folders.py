"""Tests for CSV ingestion with varied file names, compression codecs and malformed quoting."""

import bz2
import gzip
import re
import zlib
from pathlib import Path
from random import Random
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from haulscope import jobs
from haulscope.operators.chains import find_reachable_nodes
from haulscope.session import get_input_files
from haulscope.sources import csv_spans
from haulscope.sources.catalog import read_table
from haulscope.sources.csv_files import read_csv_folder
from haulscope.sources.csv_records import is_header
from haulscope.sources.csv_spans import assemble_records
from haulscope.sources.scratch import new_scratch_path, short_lived_scratch
from tests.support import (
    make_arrow_table,
    to_multiset,
    make_csv_lines,
    make_df,
    get_query_plan,
    read_published,
    to_tuples,
)

HEADER = "product_id,sku,product_name,product_category"


def products(*ids: int) -> bytes:
    return "".join([f"{HEADER}\n", *(f"{n},s{n},name,c\n" for n in ids)]).encode()


def write_csv_files(folder: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def test_counts_and_loads_files_with_varied_names_and_codecs(spark, tmp_path, caplog):
    files = {
        "products.CSV": b"\xef\xbb\xbf" + products(1),
        "Products-02.csv.GZ": gzip.compress(products(2)),
        "products/part-00000": products(3),
        "products/p.csv.gz": gzip.compress(products(*range(100, 5000), 100)),
        "products/day=1/deep/EXPORT [1].CSV.bz2": bz2.compress(products(4)),
        "products/q.deflate": zlib.compress(products(5)),
        "products/empty": b"",
        "customers.csv": b"",
        "products/_SUCCESS": products(-1),
        "products/.hidden.csv": products(-2),
        "products.csv.bak": products(-3),
    }
    folder = write_csv_files(tmp_path, files)
    summary = {
        row[0]: row[1:]
        for row in to_tuples(jobs.load_csv_full_refresh(spark, folder, folder))
    }
    assert summary["products"] == (7, 4906, 4905, 1, "loaded")
    assert summary["customers"] == (1, 0, 0, 0, "loaded")
    ids = sorted(
        n for (n,) in to_tuples(read_published(spark, folder, "products"), "product_id")
    )
    assert ids == [1, 2, 3, 4, 5, *range(100, 5000)]
    rejected = to_tuples(
        read_published(spark, folder, "rejected_lines"), "line_no", "reason"
    )
    assert rejected == [(4902, "duplicate_key")] and "products.csv.bak" in caplog.text

    # Tables the load just published to the input folder must not be treated as input files.
    report = to_tuples(jobs.check_csv_files(spark, folder, {"products": 9}))
    report_by_table = {row[0]: row[1:] for row in report}
    assert report_by_table["products"] == (7, 4906, 9, "OK")
    assert (report_by_table["customers"][3], report_by_table["shipments"][3]) == (
        "LOW",
        "MISSING",
    )


def test_non_text_file_fails_load_before_any_table_is_overwritten(spark, tmp_path, out):
    folder = write_csv_files(
        tmp_path / "in", {"products/a": products(1), "orders.zip": b"PK", "x": b""}
    )
    with pytest.raises(ValueError, match="orders.zip"):
        jobs.load_csv_full_refresh(spark, folder, out)
    assert not Path(out).exists()
    listing = {
        Path(path).name: rest
        for path, *rest in to_tuples(jobs.list_csv_files(spark, folder))
    }
    assert listing == {
        "a": ["products", "read"],
        "orders.zip": ["customer_orders", "not_text"],
        "x": [None, "no_table"],
    }


def test_truncated_record_is_rejected_once_and_later_records_load(spark, tmp_path, out):
    # These records are deliberately truncated.
    truncated = [
        '9001,s,"in one line',
        '9002,s,"in its\nthird\nline',
        '9003,s,name,"at the\nend',
    ]
    records = [HEADER, truncated[0], *(f"{n},s,name,c" for n in range(1000))]
    records += [
        truncated[1],
        *(f'{n},s,"two\nlines",c' for n in range(1000, 1500)),
        truncated[2],
    ]
    folder = write_csv_files(
        tmp_path / "in", {"products.csv": "\n".join(records).encode()}
    )
    report_df = jobs.restore_tables_from_csv(spark, folder, out).filter(
        "table_name = 'products'"
    )
    assert to_tuples(report_df, "rows_loaded", "rows_rejected", "multiline_rows") == [
        (1500, 3, 500)
    ]
    rejected = to_tuples(
        read_published(spark, out, "rejected_lines"), "line_no", "line_text", "reason"
    )
    assert sorted(rejected) == [
        (*row, "bad_shape") for row in zip([2, 1003, 2006], truncated)
    ]


def parse_reference_records(lines: list[str], max_lines: int) -> list[tuple[int, str]]:
    def has_unclosed_quote(text: str) -> bool:
        state = "start"
        for char in text:
            if state == "quoted":
                state = "closed" if char == '"' else state
            elif char == '"' and state in ("start", "closed"):
                state = "quoted"
            else:
                state = "start" if char == "," else "plain"
        return state == "quoted"

    def find_record_end(start: int) -> int:
        ends = range(start + 1, min(start + max_lines, len(lines)) + 1)
        return next(
            (
                end
                for end in ends
                if not has_unclosed_quote("\n".join(lines[start:end]))
            ),
            ends[-1],
        )

    def is_well_formed(start: int) -> bool:
        record_pattern = ",".join(['("([^"]|"")*"|[^",]*)'] * len(lines[0].split(",")))
        return bool(
            re.fullmatch(
                record_pattern + "\r?", "\n".join(lines[start : find_record_end(start)])
            )
        )

    records, start = [(1, lines[0])], 1
    while start < len(lines):
        end = find_record_end(start)
        if not is_well_formed(start):
            end = next(filter(is_well_formed, range(start + 1, end)), end)
        records.append((start + 1, "\n".join(lines[start:end])))
        start = end
    return records


def test_record_assembly_matches_sequential_parser_on_malformed_files(
    cluster_like, monkeypatch
):
    # All of these lines are deliberately corrupted.
    rng = Random(3)
    tokens = ['"', '"', '""', ",", ",", ',"', '",', "a", "\r"]
    files = [
        [
            "a,b,c",
            *("".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(1500)),
        ],
        ["a,b", *['x,"'] * 21],
        ["a,b", '1,"never closed', *["no comma"] * 20, "2,fine"],
        ['"a,b', "1,2"],
    ]
    rows = [
        line
        for n, lines in enumerate(files)
        for line in make_csv_lines(n, "products", *lines)
    ]
    monkeypatch.setattr("haulscope.sources.csv_spans.LINES_PER_CHUNK", 7)
    records_df = assemble_records(
        cluster_like.createDataFrame(make_arrow_table("csv_lines", rows)), 5
    )
    assert sorted(to_tuples(records_df, "file_id", "line_no", "line_text")) == [
        (n, *record)
        for n, lines in enumerate(files)
        for record in parse_reference_records(lines, 5)
    ]


def list_scratch_files(spark) -> list[Path]:
    return list(Path(new_scratch_path(spark, "any")).parent.rglob("*.parquet"))


def test_restore_scratch_data_is_smaller_than_input(spark, tmp_path, out):
    files = {
        "products/a": products(*range(50_000)),
        "products/b": products(7) + b'-1,s,"two\nlines",c\n',
    }
    folder = write_csv_files(tmp_path / "in", files)
    with short_lived_scratch(spark):
        report_df = jobs.restore_tables_from_csv(spark, folder, out).filter(
            "table_name = 'products'"
        )
        scratch_bytes = sum(file.stat().st_size for file in list_scratch_files(spark))
    assert to_tuples(report_df, "rows_loaded", "rows_rejected", "multiline_rows") == [
        (50_001, 1, 1)
    ]
    assert 0 < scratch_bytes < sum(map(len, files.values()))


def test_materializes_only_chunks_reachable_from_unclosed_quote(spark, monkeypatch):
    # The quoted field starts in the last line of one chunk and ends in the next chunk.
    lines = ["a,b", *['1,"x"'] * 497, '2,"one', "two", 'three"', *["3,y"] * 500]
    lines_df = spark.createDataFrame(
        make_arrow_table("csv_lines", make_csv_lines(1, "products", *lines))
    )
    monkeypatch.setattr("haulscope.sources.csv_spans.LINES_PER_CHUNK", 10)
    with short_lived_scratch(spark):
        actual = sorted(
            to_tuples(assemble_records(lines_df, 5), "line_no", "line_text")
        )
        scratch_row_count = sum(
            pq.read_metadata(file).num_rows for file in list_scratch_files(spark)
        )
    assert actual == parse_reference_records(lines, 5)
    assert 20 <= scratch_row_count < 30


def test_record_assembly_rescans_only_tables_with_unclosed_quotes(spark, source):
    rows = make_csv_lines(1, "products", "a,b", '1,"one', 'two"') + make_csv_lines(
        2, "inventory", "a", '"1"'
    )
    lines_df = read_table(spark, source(csv_lines=rows), "csv_lines")
    with (
        patch.object(
            csv_spans, "materialize", wraps=csv_spans.materialize
        ) as materialize_spy,
        patch.object(
            csv_spans, "materialize_packed", wraps=csv_spans.materialize_packed
        ) as packed_spy,
    ):
        actual = sorted(
            to_tuples(assemble_records(lines_df), "file_id", "line_no", "line_text")
        )
    assert actual == [(1, 1, "a,b"), (1, 2, '1,"one\ntwo"'), (2, 1, "a"), (2, 2, '"1"')]
    plans = "".join(
        get_query_plan(call.args[0])
        for call in materialize_spy.mock_calls + packed_spy.mock_calls
    )
    scans = re.findall(r"csv_lines.parquet\]\n(.*)", plans)
    assert len(scans) == 2 and "EqualTo(table_name,products)" in scans[1]


@pytest.mark.parametrize("record", [b"2,s,name,c\n", b'2,s,"two\nlines",c\n'])
def test_header_filter_on_assembled_records_skips_data_lines(spark, tmp_path, record):
    records_df = read_csv_folder(
        spark, write_csv_files(tmp_path, {"products.csv": products(1) + record}), 5
    )
    headers_df = records_df.filter(is_header())
    assert to_tuples(headers_df, "line_text") == [(HEADER,)]
    assert len({Path(file).parent for file in get_input_files(headers_df)}) == 1


def test_restore_handles_empty_files_blank_lines_and_null_or_duplicate_keys(
    spark, tmp_path, out
):
    # The last three records of the third file are deliberately invalid.
    files = {
        "products/a": b"",
        "products/b": products(),
        "products/c": products(1) + b'2,s,"a\n\nb",c\n1,s,"x\ny",c\n,s,"no\nkey",c\n\n',
        "customers.csv": b"",
    }
    report_df = jobs.restore_tables_from_csv(
        spark, write_csv_files(tmp_path / "in", files), out
    )
    counts = to_tuples(
        report_df, "table_name", "rows_loaded", "rows_rejected", "multiline_rows"
    )
    assert len(counts) == 9 and [row for row in counts if any(row[1:])] == [
        ("products", 2, 3, 1)
    ]
    assert sorted(
        to_tuples(read_published(spark, out, "rejected_lines"), "line_no", "reason")
    ) == [
        (6, "duplicate_key"),
        (8, "missing_required"),
        (10, "bad_shape"),
    ]


def test_finds_only_nodes_reachable_from_start_nodes(spark):
    edges_df = spark.range(14).selectExpr("id AS node", "id + 2 AS next")
    reachable_df = find_reachable_nodes(
        make_df(spark, "node long", [(3,), (99,)]), edges_df
    )
    assert to_multiset(reachable_df) == {(node,): 1 for node in range(3, 14, 2)}
