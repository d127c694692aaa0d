"""Pack documents into training sequences with vector best-fit (Panigrahy et al., 2011).

A sequence has three capacities: tokens, documents, and attention cost, which is the sum of its
pieces' squared lengths when attention is masked at document boundaries. Pieces are placed longest
first, each into the best-fitting sequence with enough capacity in all three dimensions.

Best-fit is sequential, so the pieces are hash-partitioned into shards of bounded size that are
packed independently. Each shard has a representative mix of lengths and wastes about one sequence.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from haulscope.llm.corpus import select_document_texts
from haulscope.llm.encoding import ID_BYTES, encoder_for, pack_ids
from haulscope.llm.steps import map_partition_rows, map_batches, checkpoint_to_storage

SEQUENCE_TOKENS = 2048
PIECES_PER_SHARD = 8192


@dataclass(frozen=True)
class SequenceLimits:
    """Per-sequence capacity limits, and the heuristic for choosing a sequence for each piece.

    Attributes:
        attention_share: Maximum attention cost, as a fraction of the cost of a full-length piece.
            A piece that exceeds it on its own is placed in a separate sequence.
        weights: Weights for tokens, documents and attention, each normalized by its limit.
        rule: ``norm`` minimizes the weighted norm of the capacity left after placement.
            ``dot`` maximizes the weighted dot product of the free capacity and the piece's demand.
    """

    tokens: int = SEQUENCE_TOKENS
    documents: int = 512
    attention_share: float = 1.0
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    rule: str = "norm"

    def __post_init__(self) -> None:
        if self.rule not in ("norm", "dot") or min(self.capacities) < 1:
            raise ValueError(
                f"{self} needs positive limits and the rule 'norm' or 'dot'"
            )

    @property
    def capacities(self) -> tuple[int, int, int]:
        return self.tokens, self.documents, int(self.attention_share * self.tokens**2)


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    max_tokens: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``piece``, ``start``, ``length`` and ``token_ids`` for each piece to pack.

    Each document is tokenized and ``end_id`` is appended. Only documents longer than ``max_tokens``
    are split, into full pieces and a remainder. ``token_ids`` holds little-endian uint32 values.

    A null or empty text yields only the end id. Rows with a null id are dropped, ids are
    deduplicated, other columns are ignored, and empty input gives an empty result.
    """
    return map_batches(
        select_document_texts(documents),
        partial(_split_pieces_batch, tokenizer_path, max_tokens, end_id),
        "doc_id bigint, piece int, start bigint, length bigint, token_ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Add ``sequence_id`` and the in-sequence ``offset`` to :func:`tokenize_into_pieces` output.

    Only ``doc_id``, ``piece`` and ``length`` are read. Other columns are passed through, except that
    existing ``sequence_id`` and ``offset`` columns are overwritten. Ties on length are broken by id,
    so the result does not depend on the partitioning.
    """
    checkpointed = checkpoint_to_storage(pieces.drop("sequence_id", "offset"))
    n_shards = max(1, -(-checkpointed.count() // pieces_per_shard))
    shard = pmod(xxhash64("doc_id", "piece"), lit(n_shards)).alias("shard")
    sorted_pieces = (
        checkpointed.select(shard, "doc_id", "piece", "length")
        .repartition("shard")
        .sortWithinPartitions("shard", desc("length"), "doc_id", "piece")
    )
    schema = "doc_id bigint, piece int, sequence_id bigint, offset bigint"
    assignments = map_partition_rows(
        sorted_pieces, partial(_pack_shards, limits, n_shards), schema
    )
    return checkpointed.join(assignments, ["doc_id", "piece"])


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per training sequence with ``token_ids``, ``doc_ids`` and piece ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "token_ids"))
    )
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def pack_best_fit(
    lengths: Sequence[int], limits: SequenceLimits
) -> Iterator[tuple[int, int]]:
    """Yield the sequence index and offset of each piece, placing pieces in input order."""
    capacities = np.array(limits.capacities)
    weights = np.array(limits.weights) / capacities.astype(float) ** 2
    remaining = np.repeat(capacities[:, None], len(lengths), axis=1)
    n_sequences = 0
    for length in lengths:
        if length > limits.tokens:
            raise ValueError(
                f"A piece of {length} tokens fits no sequence of {limits.tokens}"
            )
        demand = np.array([length, 1, length**2])
        feasible = np.flatnonzero(remaining[0, :n_sequences] >= length)
        feasible = feasible[
            (remaining[1, feasible] >= 1) & (remaining[2, feasible] >= length**2)
        ]
        if not len(feasible):
            best_index = n_sequences
            n_sequences = n_sequences + 1
        elif limits.rule == "norm":
            best_index = feasible[
                np.argmin(weights @ (remaining[:, feasible] - demand[:, None]) ** 2.0)
            ]
        else:
            best_index = feasible[
                np.argmax((weights * demand) @ remaining[:, feasible])
            ]
        yield int(best_index), int(limits.tokens - remaining[0, best_index])
        remaining[:, best_index] -= demand


def _split_pieces_batch(
    path: str, max_tokens: int, end_id: int, batch: pa.RecordBatch
) -> Iterator[tuple]:
    encoded = encoder_for(path).encode(batch["text"].to_pylist())
    pieces = []
    for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
        ids += pack_ids([end_id])
        for piece, start in enumerate(range(0, len(ids) // ID_BYTES, max_tokens)):
            chunk = ids[start * ID_BYTES : (start + max_tokens) * ID_BYTES]
            pieces.append((doc_id, piece, start, len(chunk) // ID_BYTES, chunk))
    return zip(*pieces)


def _pack_shards(
    limits: SequenceLimits, n_shards: int, queued: Iterator[tuple]
) -> Iterator[tuple]:
    for shard, rows in groupby(queued, itemgetter(0)):
        _, doc_ids, pieces, lengths = zip(*rows)
        for doc_id, piece, (sequence, offset) in zip(
            doc_ids, pieces, pack_best_fit(lengths, limits)
        ):
            yield doc_id, piece, sequence * n_shards + shard, offset
