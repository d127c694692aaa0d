from collections import defaultdict
from random import Random

import corpus_pipeline
from haulscope.llm.corpus import read_corpus_table
from haulscope.llm.encoding import pack_ids
from haulscope.llm.steps import checkpoint_to_storage
from tests.llm import brute_force
from tests.llm.corpora import make_edge_case_tables, generate_random_text, write_corpus
from tests.llm.test_packing import tokenize_documents
from tests.support import to_tuples


def test_each_stage_filters_expected_documents_on_edge_cases(
    spark, odd_corpus, odd_texts
):
    benchmark_items = make_edge_case_tables()["benchmark"]
    reference_filters = [
        lambda texts: [
            doc_id for doc_id, text in texts.items() if "grawlix" not in text
        ],
        lambda texts: [
            row[0] for row in brute_force.find_exact_duplicate_groups(texts) if row[3]
        ],
        lambda texts: [
            row[0]
            for row in brute_force.find_near_duplicate_groups(texts, 5, 80)
            if row[3]
        ],
        lambda texts: [
            row[0]
            for row in brute_force.compute_contamination(texts, benchmark_items)
            if not row[5]
        ],
    ]
    docs_df, texts = read_corpus_table(spark, odd_corpus, "documents"), odd_texts
    for (_, stage), get_expected_ids in zip(corpus_pipeline.STAGES, reference_filters):
        filtered_df = checkpoint_to_storage(stage(spark, docs_df, odd_corpus))
        assert filtered_df.schema == docs_df.schema and set(
            to_tuples(filtered_df)
        ) < set(to_tuples(docs_df))
        docs_df, texts = filtered_df, {
            doc_id: texts[doc_id] for doc_id in get_expected_ids(texts)
        }
        assert sorted(row.doc_id for row in docs_df.collect()) == list(texts)

    packed_rows = (
        corpus_pipeline.pack_sequences(spark, docs_df, odd_corpus).toArrow().to_pylist()
    )
    tokens_by_doc = defaultdict(bytes)
    sequence_lengths = defaultdict(int)
    for doc_id, _, token_ids in sorted(
        to_tuples(packed_rows, "doc_id", "piece", "token_ids")
    ):
        tokens_by_doc[doc_id] += token_ids
    assert tokens_by_doc == {
        doc_id: pack_ids(token_ids)
        for doc_id, token_ids in tokenize_documents(texts).items()
    }
    for sequence_id, offset, length in sorted(
        to_tuples(packed_rows, "sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id] <= 2048 - length
        sequence_lengths[sequence_id] += length


def test_keeps_duplicate_of_filtered_document_and_deletes_intermediate_files(
    spark, tmp_path, monkeypatch
):
    rng = Random(1)
    texts = [
        f"{generate_random_text(rng, 100)} {'grawlix' * (doc_id % 2)}"
        for doc_id in range(20)
    ]
    texts.append(texts[1].removesuffix("grawlix"))
    documents = [(doc_id, text, None, None) for doc_id, text in enumerate(texts)]
    corpus_dir = write_corpus(
        tmp_path,
        documents=documents,
        labels=[(doc_id, doc_id % 2, 1) for doc_id in range(20)],
    )
    shared_dir = tmp_path / "shared"
    for module in ("llm.steps", "sources.scratch"):
        monkeypatch.setattr(
            f"haulscope.{module}.shared_folder", lambda spark: str(shared_dir)
        )
    packed_df = corpus_pipeline.run(spark, corpus_dir)
    assert sorted(row.doc_id for row in packed_df.collect()) == list(range(0, 21, 2))
    assert {path.as_uri() for path in shared_dir.rglob("*.parquet")} == set(
        packed_df.inputFiles()
    )


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
