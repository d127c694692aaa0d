"""Near-duplicate detection with bottom-k MinHash sketches (Broder, 1997; Cohen and Kaplan, 2007).

A sketch retains the ``k`` smallest hash values of a document's shingles, using one hash function.

1. Exact duplicates (identical word sequences) are collapsed to the one with the smallest id.
2. An inverted index over the sketch values generates candidate pairs. Similar sketches share many
   values, so each is indexed under its rarest values only (prefix filtering).
3. Each pair's similarity is estimated from its union sketch, and unlikely pairs are pruned.
4. The remaining pairs are verified by the exact Jaccard similarity of their full shingle sets.

Sketches cannot distinguish thousands of documents that are variants of one text, or that consist
mostly of one passage, and their posting lists are too long to enumerate all pairs. Those documents
are reindexed with untruncated sketches, which gives an exact bound on every overlap. Each is
compared with one central member of its posting lists, and then only with members of other
components that pass the bound. Lists that would still produce many pairs are split by additional
values; see :mod:`haulscope.llm.long_lists`. No posting list is truncated.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    max_by,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from haulscope.llm.corpus import (
    select_document_texts,
    include_documents,
    exclude_documents,
)
from haulscope.llm.long_lists import (
    to_candidate_pairs,
    find_cross_component_pairs,
    can_meet_threshold,
)
from haulscope.llm.steps import (
    map_batches,
    checkpoint_to_storage,
    stores_result,
    iter_rows,
)
from haulscope.llm.words import LOWERCASE_TABLE, TokenizedTexts, digest
from haulscope.operators.components import connected_components
from haulscope.operators.joins import attach

# Probability that sketching misses a pair whose similarity is exactly at the threshold. It drops
# steeply above the threshold, and is zero for unions of at most k shingles.
FALSE_NEGATIVE_PROBABILITY = 1e-9
# Posting lists up to this length are expanded into all pairs; longer ones use the exact bounds.
MAX_SHORT_LIST_SIZE = 8


@dataclass(frozen=True)
class SimilarityThreshold:
    """Near duplicates have a word-shingle Jaccard similarity of at least ``min_percent``."""

    shingle_words: int = 5
    min_percent: int = 80
    sketch_size: int = 64

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.min_percent <= 100
            or self.fewest_matches < 1
        ):
            raise ValueError(
                f"{self} is out of range, or its sketch too small to find all links"
            )

    @property
    def fewest_matches(self) -> int:
        """Minimum matches in a near-duplicate pair's full union sketch, with high probability."""
        size, percent = self.sketch_size, self.min_percent
        binomial_terms = (
            comb(size, n) * percent**n * (100 - percent) ** (size - n)
            for n in range(size + 1)
        )
        return sum(
            total / 100**size <= FALSE_NEGATIVE_PROBABILITY
            for total in accumulate(binomial_terms)
        )

    def share_of(self, count: Column) -> Column:
        return ceil(count * self.min_percent / 100)

    def allows(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return overlap >= self.share_of(size + other_size - overlap)


@stores_result
def near_duplicates(
    documents: DataFrame, similarity: SimilarityThreshold = SimilarityThreshold()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Near duplicates are grouped into connected components. The smallest id in a component is its
    ``component_id`` and the document kept. Words are split on ASCII whitespace; A-Z are lowercased.

    A text shorter than a shingle counts as one shingle. A null or blank text has no shingles and
    matches nothing. Rows with a null id are dropped, ids are deduplicated, other columns are
    ignored, and empty input gives an empty result. Long texts are not truncated.
    """
    texts = select_document_texts(documents)
    sketches = _compute_sketches(
        texts, similarity.shingle_words, similarity.sketch_size
    )
    non_empty_sketches = sketches.filter("n_shingles > 0")
    exact_duplicates = _find_exact_copies(non_empty_sketches)
    components = _find_duplicate_components(
        texts, exclude_documents(non_empty_sketches, exact_duplicates), similarity
    )

    nodes = attach(
        sketches.select("doc_id", "n_shingles"), exact_duplicates, "doc_id", "left"
    ).select("doc_id", "n_shingles", coalesce("first_id", "doc_id").alias("node"))
    min_ids = checkpoint_to_storage(
        components.groupBy("component").agg(F.min("node").alias("lowest"))
    )
    labeled_components = checkpoint_to_storage(attach(components, min_ids, "component"))
    component_id = coalesce("lowest", "node")
    return attach(
        nodes,
        labeled_components,
        "node",
        "left",
        like=exact_duplicates.toDF("doc_id", "node"),
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def _find_duplicate_components(
    texts: DataFrame, sketches: DataFrame, similarity: SimilarityThreshold
) -> DataFrame:
    """Return ``node`` and ``component`` for each sketched document that has a near duplicate."""

    def find_edges(pairs: DataFrame) -> DataFrame:
        return _verify_pairs(_plausible(pairs, sketches, similarity), texts, similarity)

    # For a set this small, the union with any near duplicate fits in a sketch: the estimate is exact.
    is_small_set = (
        col("n_shingles") * 100 <= similarity.sketch_size * similarity.min_percent
    )
    min_overlap = similarity.share_of(col("n_shingles"))
    prefix_index = _build_prefix_index(
        sketches, when(is_small_set, min_overlap).otherwise(similarity.fewest_matches)
    )
    pairs = _generate_pairs_within_lists(
        prefix_index.filter(col("holders") <= MAX_SHORT_LIST_SIZE)
    )
    long_lists = prefix_index.filter(col("holders") > MAX_SHORT_LIST_SIZE)
    if long_lists.isEmpty():
        return connected_components(find_edges(checkpoint_to_storage(pairs.distinct())))

    long_list_texts = include_documents(
        texts, checkpoint_to_storage(long_lists.select("doc_id").distinct())
    )
    full_sketches = _compute_sketches(long_list_texts, similarity.shingle_words, None)
    full_index = _build_prefix_index(full_sketches, min_overlap)
    initial_pairs = checkpoint_to_storage(
        pairs.union(_pair_with_centres(full_index, similarity)).distinct()
    )
    components = connected_components(find_edges(initial_pairs))
    cross_pairs = find_cross_component_pairs(
        components, full_index, full_sketches, similarity
    )
    new_edges = find_edges(
        checkpoint_to_storage(
            cross_pairs.join(initial_pairs, initial_pairs.columns, "anti")
        )
    )
    if new_edges.isEmpty():
        return components
    return connected_components(components.union(new_edges))


def _compute_sketches(
    texts: DataFrame, shingle_words: int, size: int | None
) -> DataFrame:
    """Return each text's ``size`` smallest shingle hashes (all if ``None``) as ``retained``."""
    schema = "doc_id bigint, n_shingles bigint, digest binary, retained array<bigint>"
    return checkpoint_to_storage(
        map_batches(texts, partial(_sketch_batch, shingle_words, size), schema)
    )


def _sketch_batch(shingle_words: int, size: int | None, batch: pa.RecordBatch) -> list:
    words = TokenizedTexts(batch["text"], LOWERCASE_TABLE)
    text_indices, starts, ends = words.windows(shingle_words, or_whole=True)
    hashes = words.run_hashes(starts, ends).view(np.int64)
    hash_sets = []
    for values in np.split(
        hashes, np.searchsorted(text_indices, np.arange(1, batch.num_rows))
    ):
        values.sort()
        hash_sets.append(np.append(values[:1], values[1:][values[1:] != values[:-1]]))
    digests = [
        digest(text) for text in words.joined(words.first, words.first + words.counts)
    ]
    return [
        batch["doc_id"],
        list(map(len, hash_sets)),
        digests,
        [values[:size] for values in hash_sets],
    ]


def _find_exact_copies(sketches: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``first_id`` for documents with the same words as a lower-id one."""
    digests = sketches.select("doc_id", "digest")
    digest_groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("size")
    )
    duplicates = attach(
        digests, checkpoint_to_storage(digest_groups.filter("size > 1")), "digest"
    )
    return checkpoint_to_storage(
        duplicates.filter("doc_id > first_id").select("doc_id", "first_id")
    )


def _build_prefix_index(sketches: DataFrame, min_overlap: Column) -> DataFrame:
    """Build an inverted index where sketches sharing ``min_overlap`` values collide on the rarest.

    ``holders`` is the number of sketches containing ``value``. ``remaining`` counts the sketch's
    values that are no rarer, so it bounds the overlap with any sketch that first collides here.
    """
    postings = sketches.select(
        "doc_id", "n_shingles", explode("retained").alias("value")
    )
    doc_frequencies = postings.groupBy("value").agg(F.count("*").alias("holders"))
    shared_postings = attach(
        postings, checkpoint_to_storage(doc_frequencies.filter("holders > 1")), "value"
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("holders"), "value")
    ranked = shared_postings.withColumn(
        "remaining", row_number().over(frequency_window)
    )
    return checkpoint_to_storage(ranked.filter(col("remaining") >= min_overlap))


def _generate_pairs_within_lists(short_lists: DataFrame) -> DataFrame:
    posting_lists = short_lists.groupBy("value").agg(
        sort_array(collect_list("doc_id")).alias("ids")
    )
    exploded = posting_lists.select("ids").distinct().select("ids", posexplode("ids"))
    higher_ids = F.slice("ids", col("pos") + 2, MAX_SHORT_LIST_SIZE)
    return exploded.select(col("col").alias("low"), explode(higher_ids).alias("high"))


def _pair_with_centres(
    postings: DataFrame, similarity: SimilarityThreshold
) -> DataFrame:
    """Pair each posting list member with the list's centre, which has the least unique text."""
    member = struct(*(col(name).alias(f"other_{name}") for name in postings.columns))
    centrality = struct(col("remaining") / col("n_shingles"), bitwise_not("doc_id"))
    centres = postings.groupBy("value").agg(max_by(member, centrality).alias("centre"))
    joined = attach(
        postings, checkpoint_to_storage(centres.select("value", "centre.*")), "value"
    )
    return to_candidate_pairs(joined.filter(can_meet_threshold(similarity)))


def _plausible(
    pairs: DataFrame, sketches: DataFrame, similarity: SimilarityThreshold
) -> DataFrame:
    """Keep the pairs whose union sketch has enough values common to both documents."""
    if pairs.isEmpty():
        return pairs
    pair_sketches = _join_pair_documents(pairs, sketches, "retained")
    sketch_cols = ["low_retained", "high_retained"]
    union = F.slice(sort_array(array_union(*sketch_cols)), 1, similarity.sketch_size)
    n_matches = F.size(array_intersect(array_intersect(*sketch_cols), union))
    is_exact = F.size(union) < similarity.sketch_size
    min_matches = when(is_exact, similarity.share_of(F.size(union)))
    return checkpoint_to_storage(
        pair_sketches.filter(
            n_matches >= min_matches.otherwise(similarity.fewest_matches)
        ).select("low", "high")
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityThreshold
) -> DataFrame:
    """Keep the pairs whose exact Jaccard similarity, on unhashed shingles, meets the threshold."""
    if pairs.isEmpty():
        return pairs
    doc_ids = pairs.select(explode(array("low", "high")).alias("doc_id")).distinct()
    pair_texts = _join_pair_documents(
        pairs, checkpoint_to_storage(include_documents(texts, doc_ids)), "text"
    )
    return checkpoint_to_storage(
        map_batches(
            pair_texts,
            partial(_verify_pairs_batch, similarity),
            "low bigint, high bigint",
        )
    )


def _verify_pairs_batch(similarity: SimilarityThreshold, batch: pa.RecordBatch) -> list:
    def extract_shingles(text: str) -> set[tuple[bytes, ...]]:
        words = text.encode().lower().split()
        width = min(similarity.shingle_words, len(words))
        return set(zip(*(words[offset:] for offset in range(width))))

    def is_near_duplicate(left_text: str, right_text: str) -> bool:
        left = extract_shingles(left_text)
        right = extract_shingles(right_text)
        overlap = len(left & right)
        return 100 * overlap >= similarity.min_percent * (
            len(left) + len(right) - overlap
        )

    mask = [
        is_near_duplicate(*pair)
        for pair in iter_rows(batch.select(["low_text", "high_text"]))
    ]
    return batch.select(["low", "high"]).filter(mask).columns


def _join_pair_documents(
    pairs: DataFrame, documents: DataFrame, column: str
) -> DataFrame:
    joined = pairs
    for side in ("low", "high"):
        values = documents.select("doc_id", column).toDF(side, f"{side}_{column}")
        joined = attach(joined, values, side, like=pairs)
    return joined
