"""Tests common to all corpus queries. Edge cases are covered in each operator's test module."""

from unittest.mock import patch

import duckdb
import pytest

from haulscope.equivalent_sql import equivalent_sql
from haulscope.llm import queries
from haulscope.llm.__main__ import main
from tests.support import assert_same_as_sql, get_sample_data_path

NATIVE_QUERIES = [
    queries.personal_data,
    queries.url_verdicts,
    queries.exact_duplicate_groups,
    queries.boilerplate_removal,
    queries.toxicity_severity,
    queries.embedding_clusters,
    queries.balanced_shards,
]
PYTHON_UDF_QUERIES = [
    queries.token_counts,
    queries.packed_pieces,
    queries.near_duplicate_groups,
    queries.benchmark_contamination,
    queries.repeated_passage_removal,
    queries.filter_order_audit,
]


@pytest.mark.parametrize("query", NATIVE_QUERIES + PYTHON_UDF_QUERIES)
def test_empty_input_returns_no_rows_and_only_udf_queries_use_map_in_arrow(
    spark, empty_corpus, query
):
    dataframe_cls = type(spark.range(0))
    with patch.object(
        dataframe_cls, "mapInArrow", autospec=True, side_effect=dataframe_cls.mapInArrow
    ) as map_in_arrow_spy:
        assert query(spark, empty_corpus).collect() == []
    assert map_in_arrow_spy.called == (query in PYTHON_UDF_QUERIES)


@pytest.mark.parametrize(
    "query", list(filter(equivalent_sql, NATIVE_QUERIES + PYTHON_UDF_QUERIES))
)
def test_query_matches_equivalent_sql(spark, query):
    folder = get_sample_data_path("sf0.001")
    connection = duckdb.connect()
    for table_name in ("documents", "labels", "embeddings"):
        connection.read_parquet(f"{folder}/{table_name}.parquet").create_view(
            table_name
        )
    assert_same_as_sql(query(spark, folder), connection, equivalent_sql(query))


def test_cli_runs_query_and_writes_output(spark, odd_corpus, odd_texts, out):
    with patch("haulscope.llm.__main__.build_session", return_value=spark):
        main(["boilerplate_removal", odd_corpus, "--output", out])
    assert spark.read.parquet(out).count() == len(odd_texts)
