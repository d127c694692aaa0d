"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is called as ``stage(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing
the ``documents``, ``labels`` and ``benchmark`` tables. The first four stages are filters: they
return a subset of the rows of ``docs``, unchanged and with all input columns preserved.

Every stage treats null text as empty and never truncates long text. Rows with a null id are
dropped. Rows are deduplicated by id, keeping the one whose text sorts last. Empty input produces
an empty result.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from haulscope.llm.corpus import deduplicate_by_id, read_corpus_table, exclude_documents
from haulscope.llm.decontamination import compute_benchmark_overlap
from haulscope.llm.encoding import resolve_tokenizer_path
from haulscope.llm.exact_dedup import find_exact_duplicates
from haulscope.llm.near_dedup import near_duplicates
from haulscope.llm.packing import pack_pieces, tokenize_into_pieces
from haulscope.llm.queries import PACKING_TOKENIZER
from haulscope.llm.steps import run_steps, checkpoint_to_storage
from haulscope.llm.toxicity import (
    MAX_EXAMPLES,
    fit_model_from_labels,
    remove_toxic_documents,
)


def drop_toxic(
    spark: SparkSession, docs: DataFrame, sf_dir: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labelled documents in ``sf_dir``.

    If there are no labelled documents, nothing is flagged.
    """
    documents, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    model = fit_model_from_labels(documents, labels, max_examples)
    return remove_toxic_documents(docs, model)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest (ties: smallest id)."""
    return _exclude_rejected(docs, find_exact_duplicates(docs).filter("NOT kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of documents linked by 80% five-word shingle overlap."""
    return _exclude_rejected(docs, near_duplicates(docs).filter("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words are covered by benchmark n-grams."""
    overlap = compute_benchmark_overlap(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _exclude_rejected(docs, overlap.filter("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token ids, their checksum, sequence and offset."""
    pieces = tokenize_into_pieces(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("token_ids")))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each output to Parquet for the next stage.

    A checkpoint is deleted once the next one is written, so at most two exist at a time.
    """
    stages = (partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES)
    return run_steps(read_corpus_table(spark, sf_dir, "documents"), stages)


def _exclude_rejected(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    return exclude_documents(
        deduplicate_by_id(docs), checkpoint_to_storage(rejected_df.select("doc_id"))
    )
