"""Substring deduplication: remove long passages that also occur in an earlier document.

Recompression assigns each window of words a high-level symbol as its anchor, which is identical for
all copies of the window. Consecutive windows with the same anchor form a *span* (called a stretch
in column and parameter names).

1. Shuffle one row per span, rather than per word, to find anchors shared between documents.
2. Extract text only for spans with shared anchors, partition them by anchor, and compare their
   windows word for word.
3. Salt anchors with many spans into groups. Windows that are the first occurrence in their group
   are then compared across groups: first by hash, then by content where the hashes match.

Hashes are used only to prune candidates. Every removed window is verified by an exact comparison.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lit,
    pmod,
    struct,
    substr,
    xxhash64,
)

from haulscope.llm.corpus import (
    WHITESPACE,
    select_document_texts,
    include_documents,
    join_document_arrays,
)
from haulscope.llm.recompression import compute_window_anchors
from haulscope.llm.steps import (
    map_partition_rows,
    map_batches,
    checkpoint_to_storage,
    stores_result,
    iter_rows,
)
from haulscope.llm.words import (
    VERBATIM_TABLE,
    TokenizedTexts,
    expand_group_indices,
    digest,
)
from haulscope.operators.joins import attach

WINDOW_WORDS = 50
SPANS_PER_GROUP = 500

_MATCH_SCHEMA = (
    "doc_id bigint, start bigint, end bigint, words binary, "
    "undecided array<struct<hash: bigint, place: bigint, offset: int, length: int>>"
)
_WORD_AND_WHITESPACE_PATTERN = re.compile(f"[^{WHITESPACE}]+[{WHITESPACE}]*")


def remove_repeated_passages(
    documents: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``doc_id``, the cleaned ``text``, the original ``n_words`` and ``n_removed`` per document.

    Words matched by :func:`find_repeated_passages` are removed with their trailing whitespace. All
    other characters are preserved, and null text becomes an empty string. Other edge cases are
    handled as in that function.
    """
    texts = select_document_texts(documents)
    passages = _find_passages(texts, window_words, SPANS_PER_GROUP)
    removal_ranges = passages.groupBy("doc_id").agg(
        collect_list(array("start", "end")).alias("cuts")
    )
    texts_with_ranges = join_document_arrays(
        texts, checkpoint_to_storage(removal_ranges), element_bytes=40
    )
    schema = "doc_id bigint, text string, n_words bigint, n_removed bigint"
    return map_batches(texts_with_ranges, _remove_passages_batch, schema)


def find_repeated_passages(
    documents: DataFrame,
    window_words: int = WINDOW_WORDS,
    stretches_per_group: int = SPANS_PER_GROUP,
) -> DataFrame:
    """Return ``doc_id``, ``start`` and exclusive ``end`` word offsets of each maximal repeated passage.

    A word is repeated if it lies in a window of ``window_words`` words that also occurs in a
    document with a smaller ID. Repeats within a document are ignored. Words are split on ASCII
    whitespace and compared exactly. ``stretches_per_group`` affects the plan, never the result.

    Null texts and texts shorter than a window have no passages; long texts are not truncated. Rows
    with a null ID are dropped, rows are deduplicated by ID, other columns are ignored, and empty
    input produces an empty result.
    """
    return _find_passages(
        select_document_texts(documents), window_words, stretches_per_group
    )


@stores_result
def _find_passages(texts: DataFrame, width: int, stretches_per_group: int) -> DataFrame:
    shared_spans = _find_shared_spans(texts, width, stretches_per_group)
    candidate_texts = include_documents(
        texts, checkpoint_to_storage(shared_spans.select("doc_id"))
    )
    extracted_spans = map_batches(
        candidate_texts.join(shared_spans, "doc_id"),
        partial(_extract_spans_batch, width),
        "anchor bigint, groups bigint, doc_id bigint, first bigint, words binary",
    )
    partitioned_spans = (
        extracted_spans.select(
            pmod(xxhash64("doc_id", "first"), "groups").alias("group"), "*"
        )
        .repartition("anchor", "group")
        .sortWithinPartitions("anchor", "group", "doc_id")
    )
    matches = checkpoint_to_storage(
        map_partition_rows(
            partitioned_spans, partial(_compare_spans, width), _MATCH_SCHEMA
        )
    )
    in_group_repeats = matches.filter("undecided IS NULL").select(
        "doc_id", "start", "end"
    )
    cross_group_repeats = _find_cross_group_repeats(
        matches.filter("undecided IS NOT NULL"), width
    )
    return _merge_ranges(in_group_repeats.union(cross_group_repeats))


def _find_cross_group_repeats(stretches: DataFrame, width: int) -> DataFrame:
    """Return the ranges of ``undecided`` windows that also occur in an earlier document.

    A window's text is much larger than its hash, so it is extracted from its span only when
    another document has the same hash.
    """
    window_hashes = stretches.select("doc_id", "start", inline("undecided"))
    candidates = attach(
        window_hashes,
        checkpoint_to_storage(_filter_multi_document_keys(window_hashes, "hash")),
        "hash",
        "left_semi",
    )
    occurrences = checkpoint_to_storage(
        candidates.join(stretches.hint("merge"), ["doc_id", "start"])
        .groupBy("doc_id", substr("words", "offset", "length").alias("window"))
        .agg(F.min("place").alias("first"), collect_list("place").alias("places"))
    )
    first_occurrences = occurrences.groupBy("window").agg(
        F.min(struct("doc_id", "first")).alias("holder")
    )
    duplicates = occurrences.join(
        first_occurrences.select("holder.*"), ["doc_id", "first"], "left_anti"
    )
    starts = duplicates.select("doc_id", explode("places").alias("start"))
    return starts.withColumn("end", col("start") + width)


def _find_shared_spans(
    texts: DataFrame, width: int, stretches_per_group: int
) -> DataFrame:
    """Collect each document's spans whose anchor also occurs in another document as ``stretches``."""
    schema = "doc_id bigint, anchor bigint, first bigint, n_windows bigint"
    spans = checkpoint_to_storage(
        map_batches(texts, partial(_find_spans_batch, width), schema)
    )
    n_groups = ceil(col("size") / stretches_per_group).alias("groups")
    shared_anchors = checkpoint_to_storage(
        _filter_multi_document_keys(spans, "anchor").select("anchor", n_groups)
    )
    span_list = collect_list(struct("anchor", "groups", "first", "n_windows")).alias(
        "stretches"
    )
    return checkpoint_to_storage(
        attach(spans, shared_anchors, "anchor").groupBy("doc_id").agg(span_list)
    )


def _filter_multi_document_keys(df: DataFrame, key: str) -> DataFrame:
    key_stats = df.groupBy(key).agg(
        F.min("doc_id").alias("first_id"),
        F.max("doc_id").alias("last_id"),
        count("*").alias("size"),
    )
    return key_stats.filter("first_id < last_id").drop("last_id")


def _find_spans_batch(width: int, batch: pa.RecordBatch) -> list:
    """Split texts into spans, capped at ``width`` windows since periodic text never changes anchor."""
    words = TokenizedTexts(batch["text"], VERBATIM_TABLE)
    text_idx, starts, _ = words.windows(width)
    anchors = compute_window_anchors(words, width)[starts].view(np.int64)
    positions = starts - words.first[text_idx]
    run_starts = np.flatnonzero((positions == 0) | (anchors != np.roll(anchors, 1)))
    run_idx, chunk_idx = expand_group_indices(
        -(-np.diff(run_starts, append=len(starts)) // width)
    )
    span_starts = run_starts[run_idx] + chunk_idx * width
    n_windows = np.diff(span_starts, append=len(starts))
    return [
        batch["doc_id"].take(text_idx[span_starts]),
        anchors[span_starts],
        positions[span_starts],
        n_windows,
    ]


def _extract_spans_batch(width: int, batch: pa.RecordBatch) -> list:
    words = TokenizedTexts(batch["text"], VERBATIM_TABLE)
    text_idx, _ = expand_group_indices(batch["stretches"].value_lengths().to_numpy())
    anchors, n_groups, span_offsets, n_windows = batch["stretches"].flatten().flatten()
    starts = words.first[text_idx] + span_offsets.to_numpy()
    span_texts = words.joined(starts, starts + n_windows.to_numpy() + width - 1)
    return [anchors, n_groups, batch["doc_id"].take(text_idx), span_offsets, span_texts]


def _compare_spans(width: int, stretches: Iterator[tuple]) -> Iterator[tuple]:
    """Yield word ranges repeated within a group, and spans that still need a cross-group check."""
    for (_, _, n_groups), group_spans in groupby(stretches, itemgetter(0, 1, 2)):
        first_doc_by_text: dict[bytes, int] = {}
        for *_, doc_id, span_start, text in group_spans:
            if first_doc_by_text.setdefault(text, doc_id) < doc_id:
                yield doc_id, span_start, span_start + text.count(b" ") + 1, None, None
                continue
            offsets = list(
                accumulate((len(word) + 1 for word in text.split(b" ")), initial=0)
            )
            windows = [
                text[start : end - 1] for start, end in zip(offsets, offsets[width:])
            ]
            repeated, undecided = [], []
            for position, window in enumerate(windows, span_start):
                if first_doc_by_text.setdefault(window, doc_id) < doc_id:
                    repeated.append(position)
                elif n_groups > 1:
                    offset = offsets[position - span_start] + 1
                    undecided.append(
                        (_hash_window(window), position, offset, len(window))
                    )
            # All windows in a span overlap, so the repeated ones form a single contiguous range.
            if repeated:
                yield doc_id, repeated[0], repeated[-1] + width, None, None
            if undecided:
                yield doc_id, span_start, None, text, undecided


def _hash_window(window: bytes) -> int:
    return int.from_bytes(digest(window)[:8], "little", signed=True)


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges within each document."""
    window_spec = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_ranges = ranges.withColumn(
        "opens", coalesce(col("start") > prev_max_end, lit(True))
    )
    return (
        flagged_ranges.withColumn("passage", count_if("opens").over(window_spec))
        .groupBy("doc_id", "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("passage")
    )


def _remove_passages_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
    def remove_ranges(doc_id: int, text: str, ranges: list[list[int]] | None) -> tuple:
        if ranges is None:
            return doc_id, text, len(text.encode().split()), 0
        words = _WORD_AND_WHITESPACE_PATTERN.findall(text)
        for start, end in ranges:
            words[start:end] = [""] * (end - start)
        leading_whitespace = text[: len(text) - len(text.lstrip(WHITESPACE))]
        return (
            doc_id,
            leading_whitespace + "".join(words),
            len(words),
            sum(end - start for start, end in ranges),
        )

    return zip(*(remove_ranges(*row) for row in iter_rows(batch)))
