import zlib
from collections import defaultdict
from itertools import accumulate
from random import Random

import pytest
from tokenizers import Tokenizer

from haulscope.llm.encoding import pack_ids, resolve_tokenizer_path
from haulscope.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_best_fit,
    pack_pieces,
    tokenize_into_pieces,
)
from haulscope.llm.queries import PACKING_TOKENIZER, packed_pieces
from tests.llm.corpora import make_documents_df, generate_random_text
from tests.support import make_df, to_tuples


def tokenize_documents(texts: dict[int, str]) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    return {
        doc_id: [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 0]
        for doc_id in texts
    }


def test_pieces_cover_all_tokens_and_pack_with_minimal_padding(spark, corpus):
    folder, texts = corpus
    pieces = packed_pieces(spark, folder).toArrow().to_pylist()
    assert sorted(
        to_tuples(pieces, "doc_id", "piece", "start", "length", "ids_crc32")
    ) == [
        (doc_id, start // 2048, start, len(chunk), zlib.crc32(pack_ids(chunk)))
        for doc_id, token_ids in tokenize_documents(texts).items()
        for start in range(0, len(token_ids), 2048)
        for chunk in [token_ids[start : start + 2048]]
    ]
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        to_tuples(pieces, "sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id] <= 2048 - length
        sequence_lengths[sequence_id] += length
    assert len(sequence_lengths) <= 1.005 * sum(sequence_lengths.values()) / 2048 + 1


def test_documents_round_trip_through_multi_shard_packing(spark):
    rng = Random(1)
    texts = {
        doc_id: generate_random_text(rng, rng.randrange(15)) for doc_id in range(200)
    }
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, texts), resolve_tokenizer_path(PACKING_TOKENIZER), 64
    )
    packed_df = pack_pieces(pieces_df, SequenceLimits(tokens=64), pieces_per_shard=50)
    reconstructed = []
    for _, token_bytes, doc_ids, lengths in to_tuples(assemble_sequences(packed_df)):
        end_offsets = list(accumulate(4 * length for length in lengths))
        assert len(token_bytes) == end_offsets[-1] <= 4 * 64
        reconstructed += [
            (doc_id, token_bytes[start:end])
            for doc_id, start, end in zip(doc_ids, [0, *end_offsets], end_offsets)
        ]
    assert sorted(reconstructed) == [
        (doc_id, pack_ids(token_ids))
        for doc_id, token_ids in tokenize_documents(texts).items()
    ]


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_placement_matches_brute_force_best_fit(spark, rule):
    limits = SequenceLimits(
        64, documents=4, attention_share=0.5, weights=(1, 2, 4), rule=rule
    )
    lengths, residuals, expected = Random(3).choices(range(1, 50), k=300), [], []

    def compute_placement_cost(residual: list[int], demand: list[int]) -> float:
        terms = zip(limits.weights, residual, demand, limits.capacities)
        return sum(
            w * ((r - d) ** 2 if rule == "norm" else -r * d) / c**2
            for w, r, d, c in terms
        )

    for doc_id, length in sorted(enumerate(lengths), key=lambda piece: -piece[1]):
        demand = [length, 1, length**2]
        candidates = [
            i
            for i, residual in enumerate(residuals)
            if all(map(int.__le__, demand, residual))
        ]
        sequence_id = min(
            candidates,
            key=lambda i: compute_placement_cost(residuals[i], demand),
            default=len(residuals),
        )
        residuals += [] if candidates else [list(limits.capacities)]
        expected.append((doc_id, sequence_id, 64 - residuals[sequence_id][0]))
        residuals[sequence_id] = [
            available - used for available, used in zip(residuals[sequence_id], demand)
        ]
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    packed_df = pack_pieces(
        make_df(spark, "doc_id long, piece int, length long", rows), limits
    )
    assert sorted(to_tuples(packed_df, "doc_id", "sequence_id", "offset")) == sorted(
        expected
    )


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_respects_all_capacity_limits(rule):
    limits = SequenceLimits(
        100, documents=4, attention_share=0.3, weights=(1, 1, 1), rule=rule
    )
    lengths = sorted(Random(2).choices([1, 2, 10, 25, 40, 50, 90], k=500), reverse=True)
    lengths_by_sequence = defaultdict(list)
    for length, (sequence_id, _) in zip(
        lengths, pack_best_fit(lengths, limits), strict=True
    ):
        lengths_by_sequence[sequence_id].append(length)
    for piece_lengths in lengths_by_sequence.values():
        assert sum(piece_lengths) <= 100 and len(piece_lengths) <= 4
        assert (
            piece_lengths == [90] or sum(length**2 for length in piece_lengths) <= 3000
        )


@pytest.mark.parametrize(
    ("rule", "weights", "place"),
    [
        ("norm", (1, 0, 0), (0, 8)),
        ("norm", (0, 1, 0), (1, 7)),
        ("dot", (1, 0, 0), (1, 7)),
    ],
)
def test_rule_and_weights_select_among_feasible_sequences(rule, weights, place):
    limits = SequenceLimits(10, documents=3, weights=weights, rule=rule)
    assert list(pack_best_fit([8, 4, 3, 1], limits)) == [(0, 0), (1, 0), (1, 4), place]
