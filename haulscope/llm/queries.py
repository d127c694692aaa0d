"""Queries that apply the corpus operators to a directory of tables with production settings.

The directory contains ``documents.parquet`` and, for some queries, ``pages``, ``labels``,
``benchmark`` or ``embeddings``. Results contain digests instead of text, so runs are cheap to
compare. Call the operators directly for text, spans and token IDs; their docstrings cover edge cases.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    crc32,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    trim,
    when,
    zeroifnull,
)

from haulscope.llm.clustering import assign_clusters, fit_centroids, quantize_embeddings
from haulscope.llm.corpus import WHITESPACE, select_document_texts, read_corpus_table
from haulscope.llm.decontamination import compute_benchmark_overlap
from haulscope.llm.encoding import resolve_tokenizer_path
from haulscope.llm.exact_dedup import find_exact_duplicates, remove_whitespace
from haulscope.llm.filter_audit import (
    DuplicateFilter,
    audit_filter_orders,
    subset_survivors,
)
from haulscope.llm.line_dedup import remove_boilerplate
from haulscope.llm.near_dedup import SimilarityThreshold, near_duplicates
from haulscope.llm.packing import pack_pieces, tokenize_into_pieces
from haulscope.llm.page_labels import with_junk_label
from haulscope.llm.personal_data import detect_pii_spans
from haulscope.llm.personal_data_rules import PII_KINDS
from haulscope.llm.sharding import (
    SlotMapStore,
    compute_record_stats,
    assign_shards,
    rebalance,
)
from haulscope.llm.steps import checkpoint_to_storage
from haulscope.llm.substring_dedup import remove_repeated_passages
from haulscope.llm.token_counts import apply_patches, find_pattern_patches
from haulscope.llm.token_ledger import TokenTreeStore
from haulscope.llm.toxicity import MAX_EXAMPLES, fit_model_from_labels, score_severity
from haulscope.llm.url_filter import UrlRule, classify_urls
from haulscope.sources.scratch import new_scratch_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"

# Cleanup rules whose effect on token counts is measured: mask long numbers, drop symbol runs.
CLEANUP_REPLACEMENTS = {
    r"[0-9][0-9]{8,}": "<number>",
    r"[#$%&*][#$%&*]{2,}": "",
    r"!!+": "!",
}

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def token_counts(
    spark: SparkSession,
    folder: str,
    tokenizer_dir: str | None = None,
    ledger_dir: str | None = None,
) -> DataFrame:
    """Count tokens per document before and after cleanup, re-encoding only the affected text.

    Token trees are persisted in ``ledger_dir`` so later runs can reuse them for unchanged texts.
    """
    documents = read_corpus_table(spark, folder, "documents")
    tokenizer_path = resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    tree_store = TokenTreeStore(
        spark, ledger_dir or new_scratch_path(spark, "token-trees"), tokenizer_path
    )
    tree_store.refresh(documents)
    trees = tree_store.trees()
    patched_trees = apply_patches(
        trees,
        checkpoint_to_storage(find_pattern_patches(documents, CLEANUP_REPLACEMENTS)),
        tokenizer_path,
    )
    edit_stats = patched_trees.select(
        "doc_id", col("n_tokens").alias("after"), "n_edits", "n_chars_encoded"
    )
    return trees.join(edit_stats, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        coalesce("after", "n_tokens").alias("n_tokens_edited"),
        zeroifnull("n_edits").alias("n_edits"),
        zeroifnull("n_chars_encoded").alias("n_chars_encoded"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize PII per document: counts and a digest of high-confidence spans, and all spans as text."""
    documents = read_corpus_table(spark, folder, "documents")
    span = struct(
        array_position(lit(list(PII_KINDS)), col("kind")),
        "start",
        concat_ws(":", "kind", "start", "end").alias("written"),
    )

    def serialize_spans(spans: Column) -> Column:
        return array_join(sort_array(collect_list(spans))["written"], ",")

    is_certain = col("is_certain")
    counted_kinds = ("email", "ip", "card", "phone")
    pii_summary = (
        detect_pii_spans(documents)
        .groupBy("doc_id")
        .agg(
            *(
                count_if(is_certain & (col("kind") == kind)).alias(kind)
                for kind in counted_kinds
            ),
            serialize_spans(when(is_certain, span)).alias("certain"),
            serialize_spans(span).alias("spans"),
            count("*").alias("n_spans"),
        )
    )
    doc_ids = documents.select("doc_id").dropna().distinct()
    return doc_ids.join(pii_summary, "doc_id", "left").select(
        "doc_id",
        *(zeroifnull(kind).alias(f"n_{kind}") for kind in counted_kinds),
        sha2(coalesce("certain", lit("")), 256).alias("base_sha256"),
        coalesce("spans", lit("")).alias("spans"),
        zeroifnull("n_spans").alias("n_spans"),
        pii_summary["n_spans"].isNotNull().alias("has_personal_data"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL using static rules or templates learned from page content."""
    return classify_urls(
        with_junk_label(read_corpus_table(spark, folder, "pages")), URL_RULES
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed 2,048-token training sequences."""
    documents = read_corpus_table(spark, folder, "documents")
    pieces = tokenize_into_pieces(
        documents, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def boilerplate_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's lines that occur in five or more sources and hash the remaining text."""
    cleaned = remove_boilerplate(read_corpus_table(spark, folder, "documents"))
    kept_sha256 = sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_removed", kept_sha256)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicates, linking documents that share at least 85% of their 3-word shingles."""
    documents = read_corpus_table(spark, folder, "documents")
    return near_duplicates(
        documents, SimilarityThreshold(shingle_words=3, min_percent=85)
    )


def toxicity_severity(
    spark: SparkSession, folder: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Score each document's expected severity (0 to 2) with a model trained on ``labels``."""
    documents = read_corpus_table(spark, folder, "documents")
    model = fit_model_from_labels(
        documents, read_corpus_table(spark, folder, "labels"), max_examples
    )
    return score_severity(documents, model)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarize the matched items."""
    overlap = compute_benchmark_overlap(
        read_corpus_table(spark, folder, "documents"),
        read_corpus_table(spark, folder, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    documents = read_corpus_table(spark, folder, "documents")
    text_sha256 = sha2(remove_whitespace(col("text")), 256).alias("text_sha256")
    digests = select_document_texts(documents).select("doc_id", text_sha256)
    return find_exact_duplicates(documents).drop("identity").join(digests, "doc_id")


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in 50-grams seen in earlier documents and hash the remaining text."""
    cleaned = remove_repeated_passages(read_corpus_table(spark, folder, "documents"))
    irregular_whitespace = rf"[{WHITESPACE}](?:[{WHITESPACE}]+|(?<! ))"
    normalized_text = trim(regexp_replace("text", irregular_whitespace, " "))
    kept_sha256 = sha2(normalized_text, 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", kept_sha256)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each embedding to one of 16 clusters, with its squared distance and centroid digest."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    vectors = quantize_embeddings(embeddings, dimensions=64, scale=64)
    centroids = fit_centroids(vectors)
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    centroid_sha256 = lit(digests).cast("array<string>")[col("cluster")]
    return assign_clusters(vectors, centroids).withColumn(
        "centroid_sha256", centroid_sha256
    )


def filter_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-language removals at each step of all 120 permutations of five quality filters."""
    text = coalesce("text", lit(""))
    words = col("words")
    documents = read_corpus_table(spark, folder, "documents").select(
        "doc_id", "text", "lang"
    )
    filters = {
        "A": size(words) < 200,
        "B": 2 * size(array_distinct(words)) < size(words),
        "C": 100.0 * regexp_count(text, lit("[A-Z]")) > 3.0 * length(text),
        "D": text.rlike("[#$%&*|]"),
        "E": DuplicateFilter(text),
    }
    labels = read_corpus_table(spark, folder, "labels").selectExpr(
        "doc_id", "quality = 1 AS good", "toxic = 1 AS toxic"
    )
    tokenized = documents.withColumn(
        "words", array_remove(split(text, f"[{WHITESPACE}]+"), "")
    )
    survivors = subset_survivors(tokenized, filters, col("lang"), labels)
    return audit_filter_orders(survivors, list(filters), ["good", "toxic"])


def balanced_shards(
    spark: SparkSession, folder: str, map_dir: str | None = None
) -> DataFrame:
    """Assign each document to one of 8 shards balanced by byte size, with its position in the shard."""
    records = compute_record_stats(read_corpus_table(spark, folder, "documents"))
    map_store = SlotMapStore(spark, map_dir or new_scratch_path(spark, "slot-maps"))
    slot_map = rebalance(records, map_store, n_shards=8)
    return assign_shards(records, slot_map).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        lit(slot_map.version).alias("map_version"),
    )
