"""Persist token trees across runs, so each text is encoded once and then updated incrementally.

The store is a published table holding each document's tree and the SHA-256 digest of the text it
was built from. When the edits are known, only the affected leaves are re-encoded. When only the new
texts are available, their digests identify the documents that need a new tree. Every change writes
a new table version, so a job that fails midway leaves the previous version intact.
"""

from __future__ import annotations

from hashlib import sha256
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import sha2, unhex

from haulscope.llm.corpus import (
    select_document_texts,
    include_documents,
    exclude_documents,
)
from haulscope.llm.steps import checkpoint_to_storage
from haulscope.llm.token_counts import TREE_SCHEMA, apply_edits, build_token_trees
from haulscope.operators.summaries import create_empty_df
from haulscope.sources.published import Table
from haulscope.sources.scratch import short_lived_scratch

_TEXT_VERSION_KEY = ["doc_id", "digest"]


class TokenTreeStore:
    """Stores a corpus's token trees for one tokenizer in ``folder``. Assumes a single writer.

    Existing trees built with a different tokenizer are treated as missing.
    """

    def __init__(self, spark: SparkSession, folder: str, tokenizer_path: str):
        self._table = Table(spark, folder)
        self._tokenizer_path = tokenizer_path
        self._notes = {
            "tokenizer": sha256(Path(tokenizer_path).read_bytes()).hexdigest()
        }

    def trees(self) -> DataFrame:
        """Return the stored trees: the :func:`build_token_trees` columns plus the text ``digest``."""
        if self._has_trees():
            return self._table.read()
        return create_empty_df(self._table.spark, f"{TREE_SCHEMA}, digest binary")

    def refresh(self, documents: DataFrame) -> int:
        """Sync the store with ``documents`` and return the number of documents encoded.

        New and changed texts are encoded in full, and trees of missing documents are deleted. No
        version is written if nothing changed. Nulls and duplicates are handled as in
        :func:`build_token_trees`.
        """
        with short_lived_scratch(self._table.spark):
            texts, existing_trees = select_document_texts(documents), self.trees()
            digests = checkpoint_to_storage(texts.select("doc_id", _text_digest()))
            pending = checkpoint_to_storage(
                digests.join(existing_trees, _TEXT_VERSION_KEY, "left_anti")
            )
            n_pending = pending.count()
            if self._has_trees():
                if not n_pending and existing_trees.count() == digests.count():
                    return 0
                texts = include_documents(
                    texts, checkpoint_to_storage(pending.select("doc_id"))
                )
            new_trees = build_token_trees(texts, self._tokenizer_path).join(
                pending, "doc_id"
            )
            unchanged_trees = existing_trees.join(
                digests, _TEXT_VERSION_KEY, "left_semi"
            )
            self._table.replace(new_trees.unionByName(unchanged_trees), **self._notes)
            return n_pending

    def edit(self, documents: DataFrame, edits: DataFrame) -> DataFrame:
        """Update the trees with :func:`apply_edits` and return its result, including the new texts.

        ``documents`` holds the texts before the edits. If an edited document's tree is stale or
        missing, a ``ValueError`` is raised and nothing is changed. A job that failed before saving
        the new texts should therefore call :meth:`refresh` and then retry the edits.
        """
        existing_trees = self.trees()
        affected_docs = include_documents(
            documents, checkpoint_to_storage(edits.select("doc_id").distinct())
        )
        texts = checkpoint_to_storage(select_document_texts(affected_docs))
        stale = texts.select("doc_id", _text_digest()).join(
            existing_trees, _TEXT_VERSION_KEY, "left_anti"
        )
        if example := stale.first():
            raise ValueError(
                f"Document {example.doc_id} has no tree for its text; refresh first"
            )
        edited = checkpoint_to_storage(
            apply_edits(texts, existing_trees, edits, self._tokenizer_path)
        )
        updated_trees = edited.select("*", _text_digest()).select(
            *existing_trees.columns
        )
        unchanged_trees = exclude_documents(
            existing_trees, checkpoint_to_storage(edited.select("doc_id"))
        )
        self._table.replace(unchanged_trees.unionByName(updated_trees), **self._notes)
        return edited

    def _has_trees(self) -> bool:
        return self._table.notes == self._notes


def _text_digest() -> Column:
    return unhex(sha2("text", 256)).alias("digest")
