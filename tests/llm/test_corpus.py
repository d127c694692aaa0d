from haulscope.llm.corpus import deduplicate_by_id, read_corpus_table
from tests.support import get_query_plan, to_tuples


def test_deduplicate_by_id_does_not_shuffle_unique_rows(spark, odd_corpus, odd_texts):
    documents_df = read_corpus_table(spark, odd_corpus, "documents")
    deduplicated_df = deduplicate_by_id(documents_df)
    assert (
        deduplicated_df.schema == documents_df.schema
        and "hashpartitioning" not in get_query_plan(deduplicated_df)
    )
    actual = sorted(
        (doc_id, text or "")
        for doc_id, text in to_tuples(deduplicated_df, "doc_id", "text")
    )
    assert actual == list(odd_texts.items())
