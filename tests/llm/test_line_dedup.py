from collections import defaultdict

from haulscope.llm.corpus import WHITESPACE, join_document_arrays
from haulscope.llm.line_dedup import remove_boilerplate
from haulscope.llm.queries import boilerplate_removal
from haulscope.llm.steps import checkpoint_to_storage
from haulscope.session import is_broadcastable
from tests.llm.brute_force import sha256
from tests.support import make_df, get_query_plan, read_source_rows, to_tuples


def test_boilerplate_removal_matches_brute_force(spark, sample):
    rows = read_source_rows(sample, "documents")
    sites_by_line = defaultdict(set)
    expected = []
    lines_by_doc = {
        row["doc_id"]: row["text"].split("\n") if row["text"] else [] for row in rows
    }
    for row in rows:
        for stripped_line in filter(
            None, (line.strip(WHITESPACE) for line in lines_by_doc[row["doc_id"]])
        ):
            sites_by_line[stripped_line].add(row["source"])
    for doc_id, lines in sorted(lines_by_doc.items()):
        retained_lines = [
            line for line in lines if len(sites_by_line[line.strip(WHITESPACE)]) < 5
        ]
        expected.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                sha256("\n".join(retained_lines)),
            )
        )
    assert sorted(to_tuples(boilerplate_removal(spark, sample))) == expected
    assert any(n_removed for _, _, n_removed, _ in expected)


def test_small_file_with_large_arrays_is_not_broadcast(spark):
    documents_df = spark.range(10**9).toDF("doc_id")
    for n_arrays, expect_broadcast in [(10, True), (1000, False)]:
        ids_df = spark.range(n_arrays).toDF("doc_id")
        arrays_df = checkpoint_to_storage(
            ids_df.selectExpr("doc_id", "array_repeat(0, 1000) AS cuts")
        )
        plan = get_query_plan(
            join_document_arrays(documents_df, arrays_df, element_bytes=40)
        )
        assert is_broadcastable(arrays_df) and ("Broadcast" in plan) == expect_broadcast


def test_removes_only_shared_footer_from_edge_cases(spark, odd_corpus, odd_texts):
    footer = "  All rights reserved \n"
    assert sorted(to_tuples(boilerplate_removal(spark, odd_corpus))) == [
        (
            doc_id,
            text.count("\n") + bool(text),
            text.count(footer),
            sha256(text.replace(footer, "")),
        )
        for doc_id, text in odd_texts.items()
    ]


def test_threshold_counts_distinct_sites_not_pages(spark):
    rows = [(doc_id, "menu\n\nhome\r\nmenu", "big") for doc_id in range(20)]
    rows += [(20, " menu\n\nown", None), (21, "home\n", None), (22, "menu", "third")]
    documents_df = make_df(spark, "doc_id long, text string, host string", rows)
    cleaned_rows = sorted(
        to_tuples(remove_boilerplate(documents_df, "host", min_sites=3))
    )
    assert cleaned_rows[19:] == [
        (19, "\nhome\r", 4, 2),
        (20, "\nown", 3, 1),
        (21, "home\n", 2, 0),
        (22, "", 1, 1),
    ]


def test_low_precision_sketch_estimates_are_corrected_near_threshold(cluster_like):
    def make_lines(start: int, end: int) -> str:
        return "\n".join(f"on {n_sites} sites" for n_sites in range(start, end))

    rows = [(site, make_lines(site, 301), str(site)) for site in range(1, 301)]
    documents_df = make_df(
        cluster_like, "doc_id long, text string, source string", rows
    )
    cleaned_df = remove_boilerplate(documents_df, min_sites=100, sketch_bits=5)
    assert to_tuples(cleaned_df.filter("doc_id = 1"), "text") == [(make_lines(1, 100),)]
