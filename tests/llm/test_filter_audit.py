import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import length, lit, lower

from haulscope.llm.filter_audit import (
    DuplicateFilter,
    audit_filter_orders,
    positional_popcount,
    subset_survivors,
)
from haulscope.llm.queries import filter_order_audit
from tests.llm.brute_force import split_words
from tests.llm.corpora import make_documents_df, write_corpus
from tests.support import make_df, read_source_rows, to_tuples


def compute_reference_filter_audit(folder: str, texts: dict[int, str]) -> list[tuple]:
    ids_by_part = defaultdict(set)
    failed_ids_by_filter = defaultdict(set)
    seen_texts = set()
    for doc_id, text, lang in to_tuples(
        read_source_rows(folder, "documents"), "doc_id", "text", "lang"
    ):
        if texts.get(doc_id) == (text or ""):
            ids_by_part[lang or ""].add(doc_id)
    for doc_id, text in sorted(texts.items()):
        words = split_words(text)
        failure_flags = [
            len(words) < 200,
            100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            re.search("[#$%&*|]", text),
            text in seen_texts,
        ]
        seen_texts.add(text)
        for filter_name, failed in zip("ABCDE", failure_flags):
            failed_ids_by_filter[filter_name] |= {doc_id} if failed else set()
    high_quality_ids, toxic_ids = (
        {row["doc_id"] for row in read_source_rows(folder, "labels") if row[label] == 1}
        for label in ("quality", "toxic")
    )

    rows, shapley = [], Counter()
    for part, doc_ids in ids_by_part.items():
        for order in map("".join, permutations("ABCDE")):
            remaining = set(doc_ids)
            for step, filter_name in enumerate(order, start=1):
                failed = failed_ids_by_filter[filter_name] & doc_ids
                removed = failed & remaining
                remaining = remaining - failed
                uniquely_failed = failed.difference(
                    *(
                        failed_ids_by_filter[other]
                        for other in order
                        if other != filter_name
                    )
                )
                groups = [
                    remaining,
                    removed,
                    failed - removed,
                    uniquely_failed,
                    removed & high_quality_ids,
                    removed & toxic_ids,
                ]
                rows.append((part, order, step, *map(len, groups)))
                shapley[part, filter_name] += len(removed)
    return sorted((*row, shapley[row[0], row[1][row[2] - 1]]) for row in rows)


def test_audit_matches_applying_filters_in_every_order(cluster_like, corpus):
    folder, texts = corpus
    audit_df = filter_order_audit(cluster_like, folder)
    assert sorted(to_tuples(audit_df)) == compute_reference_filter_audit(folder, texts)


def test_document_exactly_at_threshold_passes(spark, tmp_path):
    def make_distinct_words(count: int) -> str:
        return "".join(f"w{i}\x0b" for i in range(count))

    at_threshold = {
        "A": make_distinct_words(200),
        "B": make_distinct_words(100) * 2,
        "C": "ABC" + "😀" * 96 + "É",
    }
    past_threshold = {
        "A": make_distinct_words(199),
        "B": make_distinct_words(100) * 2 + "w0",
        "C": "ABC" + "😀" * 96,
    }
    texts = {f"{name}0": at_threshold[name] for name in "ABC"}
    texts |= {f"{name}1": past_threshold[name] for name in "ABC"}
    rows = [
        (doc_id, text, None, part) for doc_id, (part, text) in enumerate(texts.items())
    ]
    audit_df = filter_order_audit(spark, write_corpus(tmp_path, documents=rows))
    target_filter_first_df = audit_df.filter(
        "step = 1 AND left(filter_order, 1) = left(part, 1)"
    )
    assert set(to_tuples(target_filter_first_df, "part", "removed")) == {
        (part, int(part[1])) for part in texts
    }


@given(st.lists(st.integers(-(2**31), 2**31 - 1), max_size=200), st.integers(1, 40))
def test_positional_popcount_counts_every_bit_position(values, n_copies):
    counts = positional_popcount(np.array(values * n_copies, np.int32))
    assert counts.tolist() == [
        n_copies * sum(value >> bit & 1 for value in values) for bit in range(32)
    ]


def test_handles_fewer_filters_null_conditions_and_no_labels(spark):
    documents_df = make_documents_df(
        spark, {1: "a", 2: "A", 3: "long", 4: "LONG", 5: None, 6: ""}
    )
    filters = {"s": length("text") < 2, "c": DuplicateFilter(lower("text"))}
    survivors = subset_survivors(
        documents_df, filters, lit(None), make_df(spark, "doc_id long", [])
    )
    assert sorted(to_tuples(audit_filter_orders(survivors, list(filters), []))) == [
        ("", "cs", 1, 3, 3, 0, 1, 4),
        ("", "cs", 2, 2, 1, 2, 1, 4),
        ("", "sc", 1, 3, 3, 0, 1, 4),
        ("", "sc", 2, 2, 1, 2, 1, 4),
    ]


def test_rejects_more_than_five_filters(spark):
    empty_df = make_documents_df(spark, {})
    filters = dict.fromkeys("ABCDEF", lit(True))
    with pytest.raises(ValueError, match="1 to 5"):
        subset_survivors(empty_df, filters, lit(""), empty_df.select("doc_id"))
