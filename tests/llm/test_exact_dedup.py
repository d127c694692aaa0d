from random import Random

from haulscope.llm.exact_dedup import find_exact_duplicates
from haulscope.llm.queries import exact_duplicate_groups
from tests.llm.brute_force import find_exact_duplicate_groups
from tests.llm.corpora import make_documents_df
from tests.support import to_multiset, to_tuples


def test_groups_match_brute_force(spark, corpus):
    folder, texts = corpus
    assert sorted(
        to_tuples(exact_duplicate_groups(spark, folder))
    ) == find_exact_duplicate_groups(texts)


def test_small_blocks_distinguish_prefixes_and_permutations_under_skew(cluster_like):
    rng = Random(1)
    texts = ["".join(rng.choices("ab é", k=rng.randrange(10))) for _ in range(600)]
    texts = dict(enumerate(texts + ["abab ab"] * 300))
    result_df = find_exact_duplicates(
        make_documents_df(cluster_like, texts), block_bytes=3
    ).drop("identity")
    assert sorted(to_tuples(result_df)) == [
        row[:4] for row in find_exact_duplicate_groups(texts)
    ]


def test_identities_are_independent_of_partitioning(spark):
    documents_df = make_documents_df(
        spark, {doc_id: "abcdefg"[: doc_id % 8] for doc_id in range(200)}
    )
    assert to_multiset(find_exact_duplicates(documents_df, 4)) == to_multiset(
        find_exact_duplicates(documents_df.repartition(5), 4)
    )
