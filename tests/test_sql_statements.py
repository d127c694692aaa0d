import json

import pytest

from haulscope import jobs
from haulscope.equivalent_sql import equivalent_sql
from haulscope.plans.adhoc.statements import (
    StatementError,
    register_views,
    split_script,
)
from haulscope.plans.dashboard.refresh import PANEL_JOBS
from haulscope.schema import EXPECTED_ROWS
from haulscope.session import run_concurrently
from tests.support import assert_same_as_sql, connect_duckdb, read_published, to_tuples


def test_split_script_ignores_semicolons_in_quotes_and_comments():
    script = """
        -- name: first
        SELECT ';', "a;b", 'it\\'s;' /* ; */ AS `c;d`;  -- don't; stop
        SELECT 2;;
        -- name: first
        SELECT 3;
        -- nothing follows
    """
    statements = split_script(script)
    assert [statement.name for statement in statements] == [
        "first",
        "statement_2",
        "first_3",
    ]
    assert statements[0].text.endswith("`c;d`")


def test_split_script_parses_raw_strings_and_nested_comments_like_spark(spark):
    script = (
        r"SELECT r'\' AS a; /* a /* b */ ; c */ SELECT 'b'; SELECT true OR'\';' = '';"
    )
    values = [
        spark.sql(statement.text).first()[0] for statement in split_script(script)
    ]
    assert values == ["\\", "b", True]
    with pytest.raises(StatementError, match="within a comment"):
        split_script("SELECT 1; /* /* */ SELECT 2")


def test_each_panel_view_matches_its_equivalent_sql(spark, awkward):
    def assert_view_matches_sql(name: str) -> None:
        view_df = spark.sql(f"SELECT * FROM {name}")
        assert_same_as_sql(
            view_df, connect_duckdb(awkward), equivalent_sql(getattr(jobs, name))
        )

    register_views(spark, awkward)
    assert len(run_concurrently(spark, assert_view_matches_sql, PANEL_JOBS)) == 27


def test_statement_can_query_views_and_current_source_tables(spark, source):
    statement = """
        SELECT negative_count, (SELECT count(*) FROM products) FROM Quality_Negative_Inventory
    """
    for row_count in (1, 2):
        source_dir = source(
            products=[{}], inventory=[{"quantity_on_hand": -1}] * row_count
        )
        assert tuple(
            jobs.query_dashboard_views(spark, source_dir, statement).first()
        ) == (row_count, 1)


def test_statements_run_in_order_and_each_result_is_stored(spark, source, out):
    source_dir = source(
        shipments=[{"actual_delivery": "2024-02-29"}, {"actual_delivery": "2024"}]
    )
    script = """
        CREATE OR REPLACE TEMPORARY VIEW arrivals AS
        SELECT shipment_id, text_date(actual_delivery) AS day FROM shipments;
        -- name: readable
        SELECT count(day), max(day) AS d, min(NULL + 1) AS d, 1 AS `a.b` FROM arrivals
    """
    ((statement_number, name, row_json),) = to_tuples(
        jobs.run_sql_statements(spark, source_dir, out, script)
    )
    assert (statement_number, name) == (2, "readable")
    assert json.loads(row_json) == {
        "count(day)": 1,
        "d": "2024-02-29",
        "d_3": None,
        "a.b": 1,
    }
    assert read_published(spark, out, "statements/readable").count() == 1


def test_error_names_failed_statement_and_earlier_results_are_preserved(
    spark, empty, out
):
    with pytest.raises(StatementError, match=r"Statement 2 \(broken\)"):
        jobs.run_sql_statements(
            spark, empty, out, "SELECT 7;\n-- name: broken\nSELECT nothing"
        )
    assert to_tuples(read_published(spark, out, "statements/statement_1")) == [(7,)]


@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_bundled_statements_match_validation_results(spark, request, data):
    source_dir = request.getfixturevalue(data)
    connection = connect_duckdb(source_dir)
    quality_report = connection.sql(
        equivalent_sql(jobs.validate_quality_checks)
    ).fetchall()
    row_count_report = connection.sql(
        equivalent_sql(jobs.validate_row_counts)
    ).fetchall()
    checks = {row[0]: row[1:4] for row in quality_report}
    counts = {row[0]: row[1] for row in row_count_report}
    for _, name, row_json in to_tuples(jobs.run_sql_statements(spark, source_dir)):
        first, second, *rest = json.loads(row_json).values()
        if name == "row_counts":
            assert (counts.pop(first), [EXPECTED_ROWS[first]]) == (second, rest)
        elif name == "null_rates":
            assert checks.pop("null_" + first.partition(".")[2])[2] == (second or 0)
        else:
            assert checks.pop(name) == (first, second, rest[0] or 0)
    assert (checks, list(counts)) == ({}, ["TOTAL"])
