"""Generate candidate pairs from posting lists that are too long to self-join.

Each row is a member of a posting list: ``value`` is the list key, ``doc_id`` is the document, and
``n_shingles`` is its size. ``remaining`` is an upper bound on its overlap with any document for
which this is the first shared list.

That bound is ineffective for pages built from reused paragraphs, because even their rarest shingles
are common. Their lists are split on additional keys. Shingles that occur in nearly the same
documents are grouped into a *phrase*, weighted by how many of its shingles a document contains.
Documents are then keyed by their first two shared phrases, their first three, and so on. Each
phrase a document skips lowers its bound, so it lands in only a few sublists. No grouping into
phrases can lose a matching pair; a poor grouping only makes the lists shrink more slowly.
"""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    max_by,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from haulscope.llm.corpus import include_documents
from haulscope.llm.steps import checkpoint_to_storage
from haulscope.operators.joins import attach

if TYPE_CHECKING:
    from haulscope.llm.near_dedup import SimilarityThreshold

# A list is long if it yields more than PAIRS_PER_MEMBER pairs per member. Long lists are split
# until their sublists together yield at most PAIRS_PER_DOCUMENT pairs per document.
PAIRS_PER_MEMBER = 4
PAIRS_PER_DOCUMENT = 16
# Each pair is joined to two sketches, so it costs about as much as this many member rows.
MEMBERS_PER_PAIR = 16
# Shingles form a phrase if their document sets have the same MinHash signature of this length.
PHRASE_HASHES = 6


def find_cross_component_pairs(
    components: DataFrame,
    lists: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityThreshold,
) -> DataFrame:
    """Return candidate pairs (``low``, ``high``) of documents in different components.

    The candidates include every such pair in the lists that meets the threshold. ``shingle_sets``
    holds all ``retained`` values of the listed documents. Lists are split for as long as that saves
    work. Lists that cannot be split, such as a cluster right at the threshold, are paired directly.
    """
    unsplit = _PostingLists(lists, components, similarity)
    long_lists = unsplit.loads.filter(col("pairs") > PAIRS_PER_MEMBER * col("size"))
    n_pairs = _count_total_pairs(long_lists)
    if not n_pairs or n_pairs <= PAIRS_PER_MEMBER * lists.count():
        return unsplit.pairs(unsplit.meetings).distinct()

    long_list_docs = checkpoint_to_storage(
        attach(lists, long_lists, "value", "left_semi").select("doc_id").distinct()
    )
    phrases = _extract_phrases(include_documents(shingle_sets, long_list_docs))
    pair_budget = PAIRS_PER_DOCUMENT * long_list_docs.count()
    pairs = unsplit.pairs(attach(unsplit.meetings, long_lists, "value", "left_semi"))
    members = _build_initial_lists(phrases, similarity)
    while n_pairs > pair_budget:
        sublists = _PostingLists(
            _split_lists(members, phrases, similarity), components, similarity
        )
        pairs_saved = n_pairs - _count_total_pairs(sublists.loads)
        if pairs_saved * MEMBERS_PER_PAIR <= sublists.members.count():
            break
        pairs = sublists.pairs(sublists.meetings)
        n_pairs = n_pairs - pairs_saved
        members = attach(sublists.members, sublists.loads, "value", "left_semi")
    return (
        unsplit.pairs(attach(unsplit.meetings, long_lists, "value", "left_anti"))
        .union(pairs)
        .distinct()
    )


def can_meet_threshold(similarity: SimilarityThreshold) -> Column:
    max_overlap = least("remaining", "other_remaining")
    return similarity.allows(max_overlap, col("n_shingles"), col("other_n_shingles"))


def to_candidate_pairs(joined: DataFrame) -> DataFrame:
    id_cols = ["doc_id", "other_doc_id"]
    pairs = joined.select(
        least(*id_cols).alias("low"), greatest(*id_cols).alias("high")
    )
    return pairs.filter("low < high")


class _PostingLists:
    """Posting lists with per-list pair counts, computed without materializing the pairs.

    A tier groups the members of a list that have the same size, overlap bound and component
    (possibly null), so the bound is checked once per pair of tiers. Only tiers outside a list's
    largest component probe for matches, so a list that is already connected generates no pairs.
    """

    def __init__(
        self, lists: DataFrame, components: DataFrame, similarity: SimilarityThreshold
    ):
        members = attach(
            lists, components.toDF("doc_id", "component"), "doc_id", "left"
        )
        tier_cols = ["n_shingles", "remaining", "component"]
        self.members = checkpoint_to_storage(
            members.withColumn("tier", xxhash64("value", *tier_cols))
        )
        tiers = checkpoint_to_storage(
            self.members.groupBy("tier", "value", *tier_cols).count()
        )
        sort_key = struct(col("component").isNotNull(), "count", "component")
        main_components = checkpoint_to_storage(
            tiers.groupBy("value").agg(
                max_by("component", sort_key).alias("main"),
                F.sum("count").alias("size"),
            )
        )

        probe_tiers = attach(tiers, main_components, "value").filter(
            _in_different_components("component", "main")
        )
        other_tiers = tiers.withColumnsRenamed(
            {c: f"other_{c}" for c in ["tier", "count", *tier_cols]}
        )
        self.meetings = checkpoint_to_storage(
            attach(probe_tiers, other_tiers, "value", like=tiers)
            .filter(
                _in_different_components("component", "other_component")
                & can_meet_threshold(similarity)
            )
            .withColumn(
                "pairs", expr("double(count) * (other_count - int(tier = other_tier))")
            )
            .filter("pairs > 0")
            .select("tier", "other_tier", "value", "size", "pairs")
        )
        self.loads = self.meetings.groupBy("value", "size").agg(
            F.sum("pairs").alias("pairs")
        )

    def pairs(self, tier_pairs: DataFrame) -> DataFrame:
        members = self.members.select("doc_id", "tier")
        other_members = members.toDF("other_doc_id", "other_tier")
        probe_members = attach(members, tier_pairs.select("tier", "other_tier"), "tier")
        return to_candidate_pairs(attach(other_members, probe_members, "other_tier"))


def _count_total_pairs(pair_counts: DataFrame) -> float:
    return pair_counts.agg(F.sum("pairs")).first()[0] or 0.0


def _extract_phrases(shingle_sets: DataFrame) -> DataFrame:
    """Return each ``phrase`` of each document with its ``weight``.

    ``later`` is the total weight of the document's more frequent phrases.
    """
    postings = shingle_sets.select(
        "doc_id", "n_shingles", explode("retained").alias("value")
    )
    signature = (F.min(xxhash64("doc_id", lit(seed))) for seed in range(PHRASE_HASHES))
    # The high bits of a phrase id encode its approximate frequency, so ids sort by frequency.
    frequency_bits = shiftleft(floor(8 * log2(count("*"))), 53)
    phrase_id = when(
        count("*") > 1, frequency_bits + shiftrightunsigned(xxhash64(*signature), 11)
    )
    phrase_lookup = checkpoint_to_storage(
        postings.groupBy("value").agg(phrase_id.alias("phrase")).dropna()
    )
    by_frequency_desc = Window.partitionBy("doc_id").orderBy(desc("phrase"))
    return checkpoint_to_storage(
        attach(postings, phrase_lookup, "value")
        .groupBy("doc_id", "n_shingles", "phrase")
        .agg(count("*").alias("weight"))
        .withColumn("later", F.sum("weight").over(by_frequency_desc) - col("weight"))
    )


def _build_initial_lists(
    phrases: DataFrame, similarity: SimilarityThreshold
) -> DataFrame:
    """Build lists keyed by first shared phrase. ``open`` is the weight a member can still match."""
    lists = phrases.selectExpr(
        "doc_id",
        "n_shingles",
        "phrase AS value",
        "weight + later AS remaining",
        "later AS open",
    )
    return _prune_members(lists, similarity)


def _split_lists(
    members: DataFrame, phrases: DataFrame, similarity: SimilarityThreshold
) -> DataFrame:
    """Split each list by the next shared phrase, with one extra sublist for no further match."""
    matched_weight = col("remaining") - col("open")
    suffix_weight = col("weight") + col("later")
    extended = (
        attach(members, phrases.drop("n_shingles"), "doc_id")
        .filter(suffix_weight <= col("open"))
        .select(
            "doc_id",
            "n_shingles",
            xxhash64("value", "phrase"),
            matched_weight + suffix_weight,
            "later",
        )
    )
    terminal = members.select("doc_id", "n_shingles", "value", matched_weight, lit(0))
    sublists = extended.union(terminal).toDF(
        "doc_id", "n_shingles", "value", "remaining", "open"
    )
    return _prune_members(sublists, similarity)


def _prune_members(members: DataFrame, similarity: SimilarityThreshold) -> DataFrame:
    return members.filter(col("remaining") >= similarity.share_of(col("n_shingles")))


def _in_different_components(component_col: str, other_col: str) -> Column:
    """Check whether two components differ, treating null as different from everything."""
    return coalesce(col(component_col) != col(other_col), lit(True))
