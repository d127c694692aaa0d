"""Measure what each of up to five filters removes, under every possible filter order.

Five filters have 32 subsets, so one 32-bit *survival bitmask* per document records which subsets it
would pass (its truth table). Counting each bit position across documents gives the survivor count
of every subset, and the removals at any step of any order are the difference of two such counts.

The texts are scanned once. Tasks reduce bitmasks with carry-save adders (Klarqvist, Muła and
Lemire, 2021) to 32 counts per part and label, so a part of any size costs one row per task.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bool_or,
    coalesce,
    col,
    expr,
    from_json,
    inline,
    lit,
    sha2,
    to_json,
    unhex,
    when,
    zeroifnull,
)

from haulscope.functions.logistics import is_true
from haulscope.llm.corpus import deduplicate_by_id
from haulscope.llm.steps import map_batches, checkpoint_to_storage, stores_result

WORD_BITS = 32
# Bit s of entry i is set if subset s excludes filter i, so a document failing i can still pass s.
SUBSET_MASKS_WITHOUT_FILTER = (
    0x55555555,
    0x33333333,
    0x0F0F0F0F,
    0x00FF00FF,
    0x0000FFFF,
)


@dataclass(frozen=True)
class DuplicateFilter:
    """A filter that rejects a document if one with a smaller id has the same text in ``value``.

    All documents are compared by the SHA-256 of that text, regardless of their part or whether they
    fail other filters.
    """

    value: Column


@stores_result
def subset_survivors(
    documents: DataFrame,
    filters: Mapping[str, Column | DuplicateFilter],
    part: Column,
    labels: DataFrame,
) -> DataFrame:
    """Return a ``survivors`` array of 32 document counts per ``part`` and label combination.

    Entry s counts the documents that pass every filter i for which bit i of s is set.

    Args:
        filters: Maps each filter name to its failure condition. A null condition counts as a pass.
        part: String expression to group documents by. Null is treated as the empty string.
        labels: ``doc_id`` and one boolean column per label. A document has a label if it is true in
            any of its rows. Nulls and rows for unknown documents are ignored.

    Texts are never truncated, and :class:`DuplicateFilter` treats a null text as empty. Documents
    with a null id are dropped, duplicate ids count once, and other columns are used only by
    ``filters`` and ``part``. An empty corpus produces no rows.
    """
    if not 0 < len(filters) <= len(SUBSET_MASKS_WITHOUT_FILTER):
        raise ValueError(
            f"A survival word holds 1 to {len(SUBSET_MASKS_WITHOUT_FILTER)} filters"
        )
    label_cols = [name for name in labels.columns if name != "doc_id"]
    true_labels = array_compact(
        array(*(when(bool_or(name), name) for name in label_cols), lit(None))
    )
    doc_labels = labels.groupBy("doc_id").agg(
        to_json(true_labels.cast("array<string>")).alias("labels")
    )
    bitmasks = _compute_survival_bitmasks(documents, list(filters.values()), part).join(
        doc_labels, "doc_id", "left"
    )
    counts = map_batches(
        bitmasks.select("part", coalesce("labels", lit("[]")).alias("labels"), "word"),
        _popcount_batch,
        "part string, labels string, counts array<bigint>",
    )
    return (
        counts.groupBy("part", "labels")
        .agg(_sum_count_arrays("counts").alias("survivors"))
        .withColumn("labels", from_json("labels", "array<string>"))
    )


def audit_filter_orders(
    survivors: DataFrame, filters: Sequence[str], labels: Sequence[str]
) -> DataFrame:
    """Expand :func:`subset_survivors` output to a row per ``part``, ``filter_order`` and ``step``.

    Each row counts the documents that are ``kept`` after the step, ``removed`` by it, ``redundant``
    (fail its filter but were removed earlier) and ``unique_fails`` (fail only its filter), plus the
    removals per label as ``<label>_lost``. ``shapley`` sums the filter's removals over all orders;
    dividing it by the number of orders gives the filter's Shapley value.
    """
    per_part = survivors.groupBy("part").agg(
        _sum_count_arrays("survivors").alias("alive"),
        *(
            _sum_count_arrays("survivors", array_contains("labels", label)).alias(
                f"alive_{label}"
            )
            for label in labels
        ),
    )
    prior_mask = col("before")
    filter_bit = col("own")
    full_mask = lit(2 ** len(filters) - 1)

    def count_removed(counts_col: str, applied_mask: Column) -> Column:
        return (
            col(counts_col)[applied_mask] - col(counts_col)[applied_mask + filter_bit]
        )

    steps = per_part.withColumn("shares", _shapley_sums(len(filters))).select(
        "*", _explode_filter_steps(filters)
    )
    return steps.select(
        "part",
        "filter_order",
        "step",
        col("alive")[prior_mask + filter_bit].alias("kept"),
        count_removed("alive", prior_mask).alias("removed"),
        (count_removed("alive", lit(0)) - count_removed("alive", prior_mask)).alias(
            "redundant"
        ),
        count_removed("alive", full_mask - filter_bit).alias("unique_fails"),
        *(
            count_removed(f"alive_{label}", prior_mask).alias(f"{label}_lost")
            for label in labels
        ),
        col("shares")[col("number")].alias("shapley"),
    )


def positional_popcount(words: np.ndarray) -> np.ndarray:
    """Count, for each bit position, how many of the 32-bit words have that bit set.

    A full adder reduces three words of equal weight to a sum word of that weight and a carry word
    of twice the weight, across all positions at once. Only the last one or two words of each weight
    are unpacked into bits.
    """
    counts, weight = np.zeros(WORD_BITS, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while n_triples := len(words) // 3:
            a, b, c = words[: 3 * n_triples].reshape(3, n_triples)
            partial_sum = a ^ b
            carries.append((a & b) | (partial_sum & c))
            words = np.concatenate([partial_sum ^ c, words[3 * n_triples :]])
        counts += weight * ((words[:, None] >> np.arange(WORD_BITS)) & 1).sum(axis=0)
        words = np.concatenate(carries)
        weight = 2 * weight
    return counts


def _compute_survival_bitmasks(
    documents: DataFrame, filters: Sequence[Column | DuplicateFilter], part: Column
) -> DataFrame:
    """Return ``doc_id``, ``part`` and ``word``, a bitmask of the subsets the document passes."""

    def evaluate_filter(rule: Column | DuplicateFilter) -> Column:
        if isinstance(rule, DuplicateFilter):
            return unhex(sha2(coalesce(rule.value, lit("")), 256))
        return is_true(rule)

    flagged = filter_results = checkpoint_to_storage(
        deduplicate_by_id(documents).select(
            "doc_id",
            coalesce(part.cast("string"), lit("")).alias("part"),
            *(
                evaluate_filter(rule).alias(f"finding_{i}")
                for i, rule in enumerate(filters)
            ),
        )
    )
    bitmask = lit(-1)
    for index, rule in enumerate(filters):
        fails = col(f"finding_{index}")
        if isinstance(rule, DuplicateFilter):
            # Aggregate to find each group's first document, then join back on its unique id.
            first_docs = filter_results.groupBy(fails).agg(
                F.min("doc_id").alias("doc_id")
            )
            is_first = lit(True).alias(f"first_{index}")
            flagged = flagged.join(
                first_docs.select("doc_id", is_first), "doc_id", "left"
            )
            fails = col(f"first_{index}").isNull()
        bitmask = bitmask.bitwiseAND(
            when(fails, SUBSET_MASKS_WITHOUT_FILTER[index]).otherwise(-1)
        )
    return flagged.select("doc_id", "part", bitmask.alias("word"))


def _popcount_batch(batch: pa.RecordBatch) -> list:
    grouped = pa.table(batch).group_by(["part", "labels"], use_threads=False)
    groups = grouped.aggregate([("word", "list")]).combine_chunks().to_batches()[0]
    counts = [
        positional_popcount(bitmasks.values.to_numpy())
        for bitmasks in groups["word_list"]
    ]
    return [groups["part"], groups["labels"], counts]


def _sum_count_arrays(counts_col: str, condition: Column | None = None) -> Column:
    """Sum arrays of 32 counts element-wise, optionally only over rows matching ``condition``."""
    counts = col(counts_col) if condition is None else when(condition, col(counts_col))
    return array(*(zeroifnull(F.sum(counts[bit])) for bit in range(WORD_BITS)))


def _explode_filter_steps(filters: Sequence[str]) -> Column:
    """Generate one row for each step of each filter order.

    ``own`` is the bit of the step's filter, and ``before`` is the bitmask of the preceding filters.
    """
    steps = [
        {
            "filter_order": "".join(filters[index] for index in order),
            "step": position + 1,
            "number": index,
            "own": 1 << index,
            "before": sum(1 << prior_index for prior_index in order[:position]),
        }
        for order in permutations(range(len(filters)))
        for position, index in enumerate(order)
    ]
    fields = "filter_order: string, step: int, number: int, own: int, before: int"
    return inline(from_json(lit(json.dumps(steps)), f"array<struct<{fields}>>"))


def _shapley_sums(n_filters: int) -> Column:
    """Return an array of each filter's total removals over all orders.

    The marginal removals after each subset are weighted by the number of orders in which exactly
    that subset precedes the filter.
    """

    def build_sum_sql(filter_bit: int) -> str:
        return " + ".join(
            f"{factorial(subset.bit_count()) * factorial(n_filters - 1 - subset.bit_count())}"
            f" * (alive[{subset}] - alive[{subset + filter_bit}])"
            for subset in range(2**n_filters)
            if not subset & filter_bit
        )

    return array(*(expr(build_sum_sql(1 << index)) for index in range(n_filters)))
