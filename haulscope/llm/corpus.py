"""Corpus table reading, and the null and duplicate handling shared by all operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, size, struct, to_json

from haulscope.llm.steps import checkpoint_to_storage
from haulscope.operators.joins import broadcast_if_small
from haulscope.sources.catalog import parquet_path

# Default word delimiters: space and ASCII control characters 9 to 13. Operators may add others.
WHITESPACE = " \t\n\x0b\x0c\r"

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
ROW_BYTES = 64


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    return spark.read.parquet(parquet_path(corpus_dir, table_name))


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Return one row per non-null id.

    Rows with a null id are dropped because no result could reference them. Among rows that share
    an id, the one whose ``order_col`` sorts last is kept, so exact duplicates count once. Only the
    id column is shuffled, plus the full rows of the ids that actually have duplicates.
    """
    non_null_df = df.filter(col(id_col).isNotNull())
    duplicate_ids = (
        non_null_df.groupBy(id_col).count().filter("count > 1").select(id_col)
    )
    if duplicate_ids.isEmpty():
        return non_null_df
    duplicate_ids = broadcast_if_small(checkpoint_to_storage(duplicate_ids))
    row = struct(non_null_df["*"])
    max_row = max_by(row, struct(order_col, to_json(row))).alias("row")
    deduped_df = (
        non_null_df.join(duplicate_ids, id_col, "left_semi")
        .groupBy(id_col)
        .agg(max_row)
        .select("row.*")
    )
    return checkpoint_to_storage(deduped_df).unionByName(
        non_null_df.join(duplicate_ids, id_col, "left_anti")
    )


def select_document_texts(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, deduplicated by id; null text becomes empty."""
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return deduplicate_by_id(
        documents.select(doc_id, coalesce("text", lit("")).alias("text"), *extra_cols)
    )


def join_document_arrays(
    texts_df: DataFrame, arrays_df: DataFrame, element_bytes: int
) -> DataFrame:
    """Left join a materialized table of ``doc_id`` and one array column to the texts.

    Unmatched documents get a null array. Position arrays compress so well that file size is a poor
    estimate of their in-memory size, so the table is broadcast only if the size estimated from its
    row and element counts is within ``MAX_BROADCAST_BYTES``.
    """
    (array_col,) = set(arrays_df.columns) - {"doc_id"}
    row_bytes = ROW_BYTES + element_bytes * size(array_col).cast("bigint")
    can_broadcast = (
        arrays_df.agg(F.sum(row_bytes)).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES
    return texts_df.join(
        arrays_df.hint("broadcast" if can_broadcast else "merge"), "doc_id", "left"
    )


def include_documents(df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Keep rows whose ``doc_id`` is in ``ids_df``, which is broadcast if small to avoid a shuffle."""
    return df.join(broadcast_if_small(ids_df.select("doc_id")), "doc_id", "left_semi")


def exclude_documents(df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is in ``ids_df``, preserving the input columns and their order."""
    excluded_ids = broadcast_if_small(ids_df.select(col("doc_id").alias("listed_id")))
    return df.join(excluded_ids, col("doc_id") == excluded_ids.listed_id, "left_anti")
