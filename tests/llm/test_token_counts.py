from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from haulscope.llm.encoding import Encoder, pack_ids, resolve_tokenizer_path
from haulscope.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER, token_counts
from haulscope.llm.steps import checkpoint_to_storage
from haulscope.llm.token_counts import (
    TokenTree,
    apply_edits,
    apply_patches,
    edit_text,
    patch_tree,
    edits_to_patches,
    find_pattern_edits,
    find_pattern_patches,
    build_token_trees,
    merge_edited_rows,
)
from tests.llm.corpora import make_documents_df, generate_random_text, write_corpus
from tests.support import make_df, to_tuples

FRAGMENTS = [
    *"aZéßµªİΣ中😀1.,'% \n\t\xa0\x1c\x85\u0301\u2000",
    " the",
    "'s",
    "  ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[COUNTING_TOKENIZER, PACKING_TOKENIZER])
def encoders(request):
    """Return the caching encoder and a reference function that tokenizes the full text."""
    tokenizer = Tokenizer.from_file(path := resolve_tokenizer_path(request.param))
    return (
        Encoder(path),
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
    )


@pytest.fixture(scope="module")
def count():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(COUNTING_TOKENIZER))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join)
    )
)
def test_segment_encoding_matches_full_text_encoding(encoders, texts):
    encoder, reference_encode = encoders
    assert encoder.encode(texts) == [pack_ids(reference_encode(text)) for text in texts]


def test_cache_eviction_bounds_size_without_changing_token_ids(encoders, monkeypatch):
    monkeypatch.setattr("haulscope.llm.encoding.MAX_REMEMBERED", 50)
    (encoder, reference_encode), text = encoders, generate_random_text(Random(4), 1000)
    assert (
        encoder.encode([text]) == [pack_ids(reference_encode(text))]
        and len(encoder) <= 50
    )


def test_tree_stays_consistent_across_repeated_edits(encoders):
    (encoder, reference_encode), rng = encoders, Random(1)
    text, tree = "", TokenTree.over([])
    for _ in range(300):
        offsets = sorted(rng.choices(range(len(text) + 1), k=2 * rng.randint(1, 4)))
        edits, expected = [], text
        for start, end in reversed(list(zip(offsets[::2], offsets[1::2]))):
            end = rng.choice([start, min(start + 1, end), end])
            replacement = "".join(rng.choices(FRAGMENTS, k=rng.choice([0, 1, 3, 500])))
            edits.insert(0, (start, end, replacement))
            expected = expected[:start] + replacement + expected[end:]
        text, tree, _ = edit_text(encoder, text, tree, edits)
        assert (text, tree.tokens[1]) == (expected, len(reference_encode(expected)))


def test_edit_at_any_offset_merges_or_splits_adjacent_segments(encoders):
    (encoder, reference_encode), text = encoders, generate_random_text(Random(2), 120)
    _, tree, _ = edit_text(encoder, "", TokenTree.over([]), [(0, 0, text)])
    for offset in range(len(text)):
        for edit in [
            (offset, offset + 1, ""),
            (offset, offset, " "),
            (offset, offset + 1, "\n"),
        ]:
            tree_copy = TokenTree(tree.chars[:], tree.tokens[:])
            edited_text, tree_copy, _ = edit_text(encoder, text, tree_copy, [edit])
            assert tree_copy.tokens[1] == len(reference_encode(edited_text))


def test_patches_and_edits_can_be_interleaved_on_same_tree(encoders):
    (encoder, reference_encode), rng = encoders, Random(5)
    text, tree = "", TokenTree.over([])
    for iteration in range(400):
        starts = sorted(rng.choices(range(len(text) + 1), k=rng.randint(1, 6)))
        edits, expected = [], text
        for start, max_end in reversed(list(zip(starts, [*starts[1:], len(text)]))):
            end = min(start + rng.choice([0, 1, 2, 700]), max_end)
            replacement = "".join(rng.choices(FRAGMENTS, k=rng.choice([0, 1, 3, 300])))
            edits.insert(0, (start, end, replacement))
            expected = expected[:start] + replacement + expected[end:]
        if iteration % 2:
            _, tree, _ = edit_text(encoder, text, tree, edits)
        else:
            patch_tree(encoder, tree, edits_to_patches(text, edits))
        text = expected
        assert (tree.chars[1], tree.tokens[1]) == (
            len(text),
            len(reference_encode(text)),
        )


def test_patch_contains_only_words_around_edits():
    edits = [(4, 7, "2"), (8, 8, "x"), (25, 26, "")]
    assert edits_to_patches("one two three four five sixth seven", edits) == [
        (3, " two three", " 2 xthree"),
        (23, " sixth", " sxth"),
    ]


def test_patched_tree_counts_match_edited_text_counts(spark, count):
    tokenizer_path = resolve_tokenizer_path(COUNTING_TOKENIZER)
    rules = {"a+": "", r"\s[a-e]": "_", r"\Z": " end"}
    texts = {
        1: generate_random_text(Random(6), 3000),
        2: "ab" * 2000,
        3: None,
        4: " \n",
    }
    documents_df = make_documents_df(spark, texts)
    trees_df = checkpoint_to_storage(build_token_trees(documents_df, tokenizer_path))
    edited_df = apply_edits(
        documents_df, trees_df, find_pattern_edits(documents_df, rules), tokenizer_path
    )
    patched_df = apply_patches(
        trees_df, find_pattern_patches(documents_df, rules), tokenizer_path
    )
    assert sorted(to_tuples(patched_df, "doc_id", "n_tokens", "n_edits")) == sorted(
        (doc_id, count(text), n_edits)
        for doc_id, text, n_edits in to_tuples(edited_df, "doc_id", "text", "n_edits")
    )


def test_rejects_stale_tree(encoders):
    with pytest.raises(ValueError, match="another version"):
        edit_text(encoders[0], "text", TokenTree.over([]), [])


def test_token_counts_match_tokenizer(spark, corpus, count):
    corpus_dir, texts = corpus
    actual = dict(to_tuples(token_counts(spark, corpus_dir), "doc_id", "n_tokens"))
    assert actual == {doc_id: count(text) for doc_id, text in texts.items()}


def test_query_counts_tokens_of_cleaned_text(spark, tmp_path, count):
    rows = [(1, "no. 123456789012 won%%% big!!!", None, None), (2, "plain", None, None)]
    counts_df = token_counts(spark, write_corpus(tmp_path, documents=rows))
    assert sorted(to_tuples(counts_df, "doc_id", "n_tokens_edited", "n_edits")) == [
        (1, count("no. <number> won big!"), 3),
        (2, 1, 0),
    ]


def test_handles_edge_case_edits_and_reencodes_long_text_incrementally(spark, count):
    long_text = generate_random_text(Random(3), 20_000)
    tokenizer_path = resolve_tokenizer_path(COUNTING_TOKENIZER)
    documents_df = make_documents_df(
        spark, {1: long_text, 2: "abcdef", 3: None, 4: "left alone"}
    )
    rows = [
        (1, 50_000, 50_003, " new "),
        (2, -5, 2, "X"),
        (2, 1, 3, None),
        (2, 5, 99, "Y"),
    ]
    rows += [
        (3, 0, 0, "b"),
        (3, 0, 0, "a"),
        (3, 0, 0, "a"),
        (4, None, 1, ""),
        (9, 0, 1, ""),
    ]
    edits_df = make_df(
        spark, "doc_id long, start long, end long, replacement string", rows
    )
    trees_df = checkpoint_to_storage(build_token_trees(documents_df, tokenizer_path))
    edited_df = checkpoint_to_storage(
        apply_edits(documents_df, trees_df, edits_df, tokenizer_path)
    )

    expected_texts = {
        1: f"{long_text[:50_000]} new {long_text[50_003:]}",
        2: "XdeY",
        3: "ab",
        4: "left alone",
    }
    merged_df = merge_edited_rows(
        documents_df.selectExpr("*", "-doc_id AS n_edits"), edited_df
    )
    assert sorted(to_tuples(merged_df)) == [
        (doc_id, text, -doc_id) for doc_id, text in expected_texts.items()
    ]
    counts = dict(
        to_tuples(merge_edited_rows(trees_df, edited_df), "doc_id", "n_tokens")
    )
    assert counts == {doc_id: count(text) for doc_id, text in expected_texts.items()}
    assert max(to_tuples(edited_df, "n_chars_encoded")) < (600,)
