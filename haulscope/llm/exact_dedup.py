"""Exact deduplication by deterministic block naming (after Karp, Miller and Rosenberg, STOC 1972).

Fixed-size blocks are sorted, and equal blocks get the same integer id (the ``name`` column). Pairs
of adjacent ids are then sorted and assigned ids in the same way, halving each document at every
level until it is reduced to one id. Ids come from comparing the values themselves, so unlike hashes
they cannot collide.

The texts are shuffled once, as blocks. Each later level shuffles 16 bytes per pair.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    explode,
    greatest,
    length,
    lit,
    min_by,
    pmod,
    replace,
    sequence,
    shiftright,
    struct,
    substring,
    when,
    xxhash64,
)

from haulscope.llm.corpus import WHITESPACE, select_document_texts
from haulscope.llm.steps import checkpoint_to_storage
from haulscope.operators.joins import attach
from haulscope.operators.summaries import grand_total

BLOCK_BYTES = 2048
# Values are sorted within buckets. The count is fixed so that ids do not depend on the cluster.
N_BUCKETS = 2**24
MAX_LEVELS = 64
# Values in more than 1 / MAX_FREQUENT_VALUES of the sampled rows get their ids before the sort.
# This threshold also bounds the number of such values.
MAX_FREQUENT_VALUES = 4096
SAMPLE_INTERVAL = 32


def remove_whitespace(text: Column) -> Column:
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITESPACE, text)


def find_exact_duplicates(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``identity`` per document.

    Texts are duplicates if they are identical after removing ASCII whitespace. Each group keeps the
    text with the most characters, breaking ties by smallest id.

    Null, empty and blank texts are all equal. Rows with a null id are dropped, duplicate ids count
    once, other columns are ignored, and empty input gives an empty result. Texts may be of any
    length; each doubling in length adds one level.
    """
    content_ids = _compute_content_ids(select_document_texts(documents), block_bytes)
    canonical_id = min_by("doc_id", struct(-col("n_chars"), "doc_id"))
    groups = content_ids.groupBy("identity").agg(
        canonical_id.alias("keep_id"), count("*").alias("size")
    )
    keep_id = coalesce("keep_id", "doc_id")
    return attach(
        content_ids,
        checkpoint_to_storage(groups.filter("size > 1")),
        "identity",
        "left",
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
        "identity",
    )


def _compute_content_ids(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Return ``doc_id``, ``n_chars`` and ``identity``, which encodes the final id and its level."""
    level_results: list[DataFrame] = []
    values = _split_into_blocks(texts, block_bytes)
    while not level_results or not values.isEmpty():
        pairs = checkpoint_to_storage(_pair_adjacent_ids(_assign_value_ids(values)))
        identity = (col("left") * MAX_LEVELS + len(level_results)).alias("identity")
        level_results.append(
            pairs.filter("width = 1").select("doc_id", "n_chars", identity)
        )
        values = pairs.filter("width > 1").select(
            "doc_id",
            "n_chars",
            shiftright(col("width") + 1, 1).alias("width"),
            "position",
            struct("left", "right").alias("value"),
        )
    return reduce(DataFrame.unionByName, level_results)


def _split_into_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Return a ``value`` and ``position`` per block; ``width`` is the document's block count."""
    normalized = texts.select(
        "doc_id",
        length("text").alias("n_chars"),
        remove_whitespace(col("text")).cast("binary").alias("bytes"),
    )
    n_blocks = greatest(ceil(length("bytes") / block_bytes), lit(1)).cast("int")
    exploded = normalized.withColumn(
        "position", explode(sequence(lit(0), n_blocks - 1))
    )
    block = substring("bytes", col("position") * block_bytes + 1, block_bytes)
    return exploded.select(
        "doc_id", "n_chars", n_blocks.alias("width"), "position", block.alias("value")
    )


def _assign_value_ids(values: DataFrame) -> DataFrame:
    """Add a non-zero id column, ``name``, that maps one-to-one to the input ``value``.

    A frequent value would skew the sort toward one task. It gets a negative id from a broadcast
    lookup table instead, and its rows are salted across buckets with ``value`` set to null.
    """
    joined = values.join(broadcast(_assign_frequent_value_ids(values)), "value", "left")
    needs_id = col("name").isNull()
    bucket_hash = when(needs_id, xxhash64("value")).otherwise(
        xxhash64("doc_id", "position")
    )
    bucketed = joined.withColumns(
        {
            "bucket": pmod(bucket_hash, lit(N_BUCKETS)),
            "value": when(needs_id, col("value")),
        }
    )
    return bucketed.withColumn("name", coalesce("name", _id_from_rank()))


def _assign_frequent_value_ids(values: DataFrame) -> DataFrame:
    """Assign negative ids to at most ``MAX_FREQUENT_VALUES`` frequent values found by sampling.

    The choice of values does not affect which documents compare equal.
    """
    sample = values.filter(pmod(xxhash64("doc_id"), lit(SAMPLE_INTERVAL)) == 0)
    counts = sample.groupBy("value").count()
    threshold = greatest(grand_total(counts, "count") / MAX_FREQUENT_VALUES, lit(1))
    return (
        counts.filter(col("count") > threshold)
        .withColumn("bucket", pmod(xxhash64("value"), lit(N_BUCKETS)))
        .select("value", (-_id_from_rank()).alias("name"))
    )


def _id_from_rank() -> Column:
    rank = dense_rank().over(
        Window.partitionBy("bucket").orderBy(asc_nulls_last("value"))
    )
    return rank.cast("bigint") * N_BUCKETS + col("bucket")


def _pair_adjacent_ids(value_ids: DataFrame) -> DataFrame:
    """Pair adjacent ids as ``left`` and ``right``, padding a missing right id with 0."""
    is_left = col("position") % 2 == 0
    half_pairs = value_ids.select(
        "doc_id",
        "n_chars",
        "width",
        shiftright("position", 1).alias("position"),
        when(is_left, col("name")).otherwise(0).alias("left"),
        when(~is_left, col("name")).otherwise(0).alias("right"),
    )
    return half_pairs.groupBy("doc_id", "n_chars", "width", "position").agg(
        F.sum("left").alias("left"), F.sum("right").alias("right")
    )
