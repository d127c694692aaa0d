from random import Random

import pyarrow as pa
import pytest

from haulscope.llm.queries import repeated_passage_removal
from haulscope.llm.recompression import compute_window_anchors
from haulscope.llm.substring_dedup import (
    _MATCH_SCHEMA,
    _find_cross_group_repeats,
    remove_repeated_passages,
    find_repeated_passages,
)
from haulscope.llm.words import VERBATIM_TABLE, TokenizedTexts
from tests.llm.brute_force import sha256, mask_repeated_ngrams
from tests.llm.corpora import make_documents_df, generate_random_text
from tests.support import make_df, to_tuples


def generate_overlapping_texts(rng: Random, vocab_size: int, n_texts: int) -> list[str]:
    """Generate texts from overlapping slices of one source that includes runs and periodic patterns."""
    source_words = f"{generate_random_text(rng, 300, vocab_size)} {'a ' * 70} {'a e i ' * 30}".split()

    def random_slice() -> str:
        start = rng.randrange(len(source_words))
        return " ".join(source_words[start : start + rng.randrange(120)])

    return [
        f"{random_slice()} {generate_random_text(rng, 5, vocab_size)} {random_slice()}"
        for _ in range(n_texts)
    ]


def test_passage_removal_matches_brute_force(spark, corpus):
    corpus_dir, texts = corpus
    assert sorted(to_tuples(repeated_passage_removal(spark, corpus_dir))) == [
        (doc_id, len(words), words.count(None), sha256(" ".join(filter(None, words))))
        for doc_id, words in mask_repeated_ngrams(texts, 50).items()
    ]


@pytest.mark.parametrize("vocabulary", [2, 5, 5000])
@pytest.mark.parametrize("width", [1, 7, 16, 50])
def test_identical_windows_share_anchor_regardless_of_context(
    vocabulary, width, monkeypatch
):
    monkeypatch.setattr("haulscope.llm.recompression.SECTION_WINDOWS", 70)
    anchor_by_window = {}
    for text in generate_overlapping_texts(Random(width), vocabulary, 150):
        tokenized = TokenizedTexts(pa.array([text]), VERBATIM_TABLE)
        _, starts, ends = tokenized.windows(width)
        for window, anchor in zip(
            tokenized.joined(starts, ends), compute_window_anchors(tokenized, width)
        ):
            assert anchor_by_window.setdefault(window, anchor) == anchor


def test_anchors_are_shared_by_many_windows():
    anchors = compute_window_anchors(
        TokenizedTexts(
            pa.array([generate_random_text(Random(1), 20_000)]), VERBATIM_TABLE
        ),
        50,
    )
    assert len(set(anchors)) < len(anchors) / 10


def test_finds_all_repeats_when_anchor_groups_are_split(cluster_like):
    texts = dict(enumerate(generate_overlapping_texts(Random(4), 50, 60)))
    passages_df = find_repeated_passages(
        make_documents_df(cluster_like, texts), 30, stretches_per_group=3
    )
    actual = [
        (doc_id, position)
        for doc_id, start, end in to_tuples(passages_df)
        for position in range(start, end)
    ]
    assert sorted(actual) == [
        (doc_id, position)
        for doc_id, words in mask_repeated_ngrams(texts, 30).items()
        for position, word in enumerate(words)
        if word is None
    ]


def test_cross_group_hash_collisions_are_not_reported_as_repeats(spark):
    texts = {1: "é a b", 2: "é a c", 3: "ö a b", 4: "ö a c", 5: "ö a d"}
    rows = [
        (doc_id, 10, None, text.encode(), [(7, 11, 4, 3)])
        for doc_id, text in texts.items()
    ]
    repeats_df = _find_cross_group_repeats(make_df(spark, _MATCH_SCHEMA, rows), width=2)
    assert sorted(to_tuples(repeats_df)) == [(3, 11, 13), (4, 11, 13)]


def test_preserves_remaining_whitespace_and_intra_document_repeats(spark):
    texts = {1: "a b c a b c", 2: "\tx\n\na  b\nc y  z\n"}
    cleaned_df = remove_repeated_passages(
        make_documents_df(spark, texts), window_words=3
    )
    assert sorted(to_tuples(cleaned_df)) == [
        (1, "a b c a b c", 6, 0),
        (2, "\tx\n\ny  z\n", 6, 3),
    ]
