"""Detect benchmark contamination with a prefix-filtered set join (Xiao et al., WWW 2008).

Each window of a benchmark item is represented as a set of (shingle, offset) pairs. A document span
that contains the required fraction of this set must contain one of its first few shingles under any
fixed ordering. Shingles are ordered by ascending corpus frequency, so these prefixes (a single
shingle when all are required) produce very few false-positive candidates.

The texts are scanned twice, to count and to probe, and are never shuffled. A bounded-size bitmap
filters out non-benchmark shingles within each task. There is no limit on the benchmark's size.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_or,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    conv,
    expr,
    greatest,
    inline,
    lit,
    posexplode,
    row_number,
    sha2,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from haulscope.llm.corpus import select_document_texts
from haulscope.llm.steps import map_batches, checkpoint_to_storage
from haulscope.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts, expand_group_indices
from haulscope.operators.joins import attach

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
BITS_PER_TOKEN = 1024
MAX_BITMAP_BITS = 2**28


def compute_benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    contained_percent: int = 100,
    hit_percent: int = 5,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` per document.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. A window is
    ``window_words`` consecutive words of an item, or the entire item if it is shorter. It matches a
    document span of the same length that has at least ``contained_percent`` of its shingles at the
    same offsets; 100 requires identical words. Every word in a matching span counts as a hit. A
    document is contaminated if it has any hits and they cover at least ``hit_percent`` of its
    words. ``item_ids`` is a sorted array of strings.

    Null texts have no words, and long texts are not truncated. Items with a null id produce hits
    but are not listed, and duplicate items are listed once. Documents with a null id are dropped,
    duplicate ids count once, and other columns are ignored. An empty benchmark produces no hits,
    and an empty corpus produces no rows.
    """
    texts = select_document_texts(documents)
    items = benchmark.select(col("item_id").cast("string"), "text").filter(
        "text IS NOT NULL"
    )
    schema = "item_id string, window string, width int, tokens array<bigint>"
    windows = checkpoint_to_storage(
        map_batches(items, partial(_extract_windows_batch, window_words), schema)
    )
    item_sets, members = _group_by_item_set(windows)
    prefixes = _select_prefix_shingles(item_sets, texts, contained_percent)

    probe_type = (
        "struct<token: bigint, position: bigint, lead: bigint, context: string>"
    )
    doc_probes = checkpoint_to_storage(
        map_batches(
            texts,
            partial(_build_probes_batch, _build_shingle_filter(prefixes), window_words),
            f"doc_id bigint, n_words bigint, probes array<{probe_type}>",
        )
    )
    occurrences = _find_occurrences(
        doc_probes.select("doc_id", "n_words", inline("probes")), prefixes
    )
    matched_sets = occurrences.select("doc_id", "item_set").distinct()
    matches = attach(matched_sets, members, "item_set", like=occurrences)
    doc_items = matches.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )

    n_hit = coalesce("n_hit", lit(0))
    return (
        doc_probes.join(_count_matched_words(occurrences), "doc_id", "left")
        .join(doc_items, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
            ((n_hit > 0) & (100 * n_hit >= hit_percent * col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def _group_by_item_set(windows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct windows with their ``item_set``, and each set's ``item_id`` rows.

    All windows of a passage shared by many items have the same set. A document's matches are
    deduplicated by set first, so it joins to those items once rather than once per window. A set's
    id is 120 bits of its members' SHA-256 digests, combined with an XOR aggregation.
    """
    digest = sha2("item_id", 256)
    chunks = (
        conv(digest.substr(start, 15), 16, 10).cast("bigint") for start in (1, 16)
    )
    set_id = concat_ws(":", *(F.hex(bit_xor(chunk)) for chunk in chunks)).alias(
        "item_set"
    )
    item_sets = checkpoint_to_storage(
        windows.distinct().groupBy("window", "width", "tokens").agg(set_id)
    )
    members = attach(windows.select("item_id", "window"), item_sets, "window")
    return item_sets, checkpoint_to_storage(
        members.select("item_set", "item_id").distinct()
    )


class _ShingleFilter(NamedTuple):
    """A bitmap prefilter with a bit set for each target token, plus the shingle widths in use."""

    widths: list[int]
    bitmap: np.ndarray

    def passing(
        self, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start word and token of each shingle that passes the filter.

        The result may include false positives.
        """
        chunks = [np.zeros((3, 0), np.int64)]
        for width in self.widths:
            text_indices, starts, ends = words.windows(width)
            tokens = words.run_hashes(starts, ends).view(np.int64)
            cells = self.bitmap[(tokens >> 6) & (len(self.bitmap) - 1)]
            passed = np.flatnonzero((cells >> (tokens & 63)) & 1)
            chunks.append(
                np.stack([text_indices[passed], starts[passed], tokens[passed]])
            )
        candidates = np.concatenate(chunks, axis=1)
        return tuple(candidates[:, np.argsort(candidates[0], kind="stable")])


def _build_shingle_filter(shingles: DataFrame) -> Broadcast:
    """Aggregate shingles into a broadcast bitmap filter of at most ``MAX_BITMAP_BITS`` bits."""
    count, widths = shingles.agg(F.count("*"), collect_set("width")).first()
    n_cells = min(MAX_BITMAP_BITS, BITS_PER_TOKEN << count.bit_length()) // 64
    cell = shiftright("token", 6).bitwiseAND(n_cells - 1).alias("cell")
    bits = bit_or(expr("shiftleft(1L, int(token & 63))")).alias("bits")
    nonzero_cells = shingles.groupBy(cell).agg(bits).toArrow()
    bitmap = np.zeros(n_cells, np.int64)
    bitmap[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return shingles.sparkSession.sparkContext.broadcast(
        _ShingleFilter(sorted(widths), bitmap)
    )


def _select_prefix_shingles(
    windows: DataFrame, texts: DataFrame, contained_percent: int
) -> DataFrame:
    """Select each distinct window's rarest shingles, one more than a match is allowed to miss."""
    min_overlap = greatest(ceil(size("tokens") * contained_percent / 100), lit(1))
    shingles = checkpoint_to_storage(
        windows.select(
            "window",
            "item_set",
            "width",
            size("tokens").alias("n_shingles"),
            min_overlap.alias("needed"),
            posexplode("tokens").alias("offset", "token"),
        )
    )
    batch_counts = map_batches(
        texts,
        partial(_count_tokens_batch, _build_shingle_filter(shingles)),
        "token bigint, n bigint",
    )
    counts = checkpoint_to_storage(
        batch_counts.groupBy("token").agg(F.sum("n").alias("in_corpus"))
    )
    # Nulls sort first, so shingles absent from the corpus rank as the rarest.
    by_rarity = Window.partitionBy("window").orderBy("in_corpus", "token", "offset")
    ranked = attach(shingles, counts, "token", "left").withColumn(
        "rank", row_number().over(by_rarity)
    )
    return checkpoint_to_storage(
        ranked.filter("rank <= n_shingles - needed + 1").drop("rank", "in_corpus")
    )


def _find_occurrences(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``item_set``, ``start`` and ``end`` of in-bounds, verified matches."""
    length = col("n_shingles") + col("width") - 1
    start = col("position") - col("offset")
    is_long_enough = col("n_words") >= length
    is_in_bounds = start.between(0, col("n_words") - length)
    candidates = attach(probes, prefixes, "token").filter(is_long_enough & is_in_bounds)
    span = F.slice(split("context", " "), col("lead") - col("offset") + 1, length)
    verified = candidates.filter(
        _count_aligned_shingles(span, split("window", " ")) >= col("needed")
    )
    return checkpoint_to_storage(
        verified.select(
            "doc_id", "item_set", start.alias("start"), (start + length).alias("end")
        )
    )


def _count_aligned_shingles(words: Column, window_words: Column) -> Column:
    """Count aligned shingles: the positions that end a run of ``width`` matching words."""

    def update_counts(acc: Column, is_equal: Column) -> Column:
        streak = when(is_equal, acc.streak + 1).otherwise(0)
        n_aligned = acc.found + (streak >= col("width")).cast("int")
        return struct(streak.alias("streak"), n_aligned.alias("found"))

    word_matches = zip_with(
        words, window_words, lambda word, expected: word == expected
    )
    initial = struct(lit(0).alias("streak"), lit(0).alias("found"))
    return aggregate(word_matches, initial, update_counts, lambda acc: acc.found)


def _count_matched_words(occurrences: DataFrame) -> DataFrame:
    """Count the words covered by matches in each document, counting overlaps only once."""
    by_start = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    added = greatest(col("end") - greatest("start", prev_max_end), lit(0))
    return (
        occurrences.withColumn("added", added)
        .groupBy("doc_id")
        .agg(F.sum("added").alias("n_hit"))
    )


def _extract_windows_batch(window_words: int, batch: pa.RecordBatch) -> list:
    words = TokenizedTexts(batch["text"], ALPHANUMERIC_TABLE)
    item_indices, starts, ends = words.windows(window_words, or_whole=True)
    widths = np.minimum(ends - starts, SHINGLE_WORDS)
    n_shingles = ends - starts - widths + 1
    window_indices, offsets = expand_group_indices(n_shingles)
    shingle_starts = starts[window_indices] + offsets
    tokens = words.run_hashes(
        shingle_starts, shingle_starts + widths[window_indices]
    ).view(np.int64)
    token_lists = _to_list_array(n_shingles, pa.array(tokens))
    return [
        batch["item_id"].take(item_indices),
        words.joined(starts, ends),
        widths,
        token_lists,
    ]


def _count_tokens_batch(screen: Broadcast, batch: pa.RecordBatch) -> tuple:
    _, _, tokens = screen.value.passing(
        TokenizedTexts(batch["text"], ALPHANUMERIC_TABLE)
    )
    return np.unique(tokens, return_counts=True)


def _build_probes_batch(
    screen: Broadcast, window_words: int, batch: pa.RecordBatch
) -> list:
    """Build a probe for each shingle that passes the filter.

    ``context`` holds every word that a window containing the shingle could cover, and ``lead`` is
    the number of those words that precede the shingle.
    """
    words = TokenizedTexts(batch["text"], ALPHANUMERIC_TABLE)
    text_indices, starts, tokens = screen.value.passing(words)
    positions = starts - words.first[text_indices]
    leads = np.minimum(positions, window_words - 1)
    ends = starts + np.minimum(words.counts[text_indices] - positions, window_words)
    contexts = pa.array(words.joined(starts - leads, ends), pa.string())
    probes = pa.StructArray.from_arrays(
        [tokens, positions, leads, contexts], ["token", "position", "lead", "context"]
    )
    probe_counts = np.bincount(text_indices, minlength=batch.num_rows)
    return [batch["doc_id"], words.counts, _to_list_array(probe_counts, probes)]


def _to_list_array(sizes: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)), values)
