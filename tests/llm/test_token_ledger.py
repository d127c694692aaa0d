from random import Random

import pytest
from tokenizers import Tokenizer

from haulscope.llm.corpus import read_corpus_table
from haulscope.llm.encoding import resolve_tokenizer_path
from haulscope.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER, token_counts
from haulscope.llm.token_ledger import TokenTreeStore
from tests.llm.corpora import make_documents_df, generate_random_text
from tests.support import to_multiset, make_df, stopping_at, to_tuples

EDITS_SCHEMA = "doc_id long, start long, end long, replacement string"


@pytest.fixture
def ledger(spark, out):
    """Return a factory that reopens the same token tree store, simulating a later run."""
    return lambda tokenizer_name=COUNTING_TOKENIZER: TokenTreeStore(
        spark, out, resolve_tokenizer_path(tokenizer_name)
    )


def assert_token_counts(
    open_store, texts: dict[int, str | None], tokenizer_name: str = COUNTING_TOKENIZER
) -> None:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    assert sorted(
        to_tuples(open_store(tokenizer_name).trees(), "doc_id", "n_tokens")
    ) == [
        (doc_id, len(tokenizer.encode(text or "", add_special_tokens=False)))
        for doc_id, text in sorted(texts.items())
    ]


def test_refresh_encodes_only_new_and_changed_texts(cluster_like, ledger):
    texts = {1: "stays as it is", 2: "the same length", 3: "goes away", 4: None}
    assert ledger().refresh(make_documents_df(cluster_like, texts)) == 4
    texts = {1: texts[1], 2: "t h e s a m e l", 4: "", 5: texts[1]}
    assert ledger().refresh(make_documents_df(cluster_like, texts)) == 2
    assert_token_counts(ledger, texts)
    assert ledger().refresh(make_documents_df(cluster_like, {})) == 0
    assert_token_counts(ledger, {})


def test_changing_tokenizer_invalidates_stored_trees(spark, ledger):
    texts = {1: "Größenwahn 12345678"}
    ledger().refresh(make_documents_df(spark, texts))
    assert ledger(PACKING_TOKENIZER).refresh(make_documents_df(spark, texts)) == 1
    assert_token_counts(ledger, texts, PACKING_TOKENIZER)


def test_edits_are_persisted_and_applied_exactly_once(spark, ledger):
    texts = {1: generate_random_text(Random(1), 3000), 2: "untouched"}
    documents_df = make_documents_df(spark, texts)
    edits_df = make_df(
        spark,
        EDITS_SCHEMA,
        [(1, 5000, 5004, "é 😀,"), (9, 0, 1, "x"), (None, 0, 1, "x")],
    )
    ledger().refresh(documents_df)
    with stopping_at("out"):
        ledger().edit(documents_df, edits_df)
    assert_token_counts(ledger, texts)

    texts[1] = texts[1][:5000] + "é 😀," + texts[1][5004:]
    [(text, n_chars_encoded)] = to_tuples(
        ledger().edit(documents_df, edits_df), "text", "n_chars_encoded"
    )
    assert text == texts[1] and n_chars_encoded < len(text) / 10
    with pytest.raises(ValueError, match="Document 1 has no tree"):
        ledger().edit(documents_df, edits_df)
    assert ledger().refresh(make_documents_df(spark, texts)) == 0
    assert_token_counts(ledger, texts)


def test_query_persists_trees_for_edge_case_rows(
    spark, ledger, odd_corpus, odd_texts, out
):
    counts_df = token_counts(spark, odd_corpus, ledger_dir=out)
    assert_token_counts(ledger, odd_texts)
    assert to_multiset(counts_df, "doc_id", "n_tokens") == to_multiset(
        ledger().trees(), "doc_id", "n_tokens"
    )
    files_before = ledger().trees().inputFiles()
    assert ledger().refresh(read_corpus_table(spark, odd_corpus, "documents")) == 0
    assert ledger().trees().inputFiles() == files_before
