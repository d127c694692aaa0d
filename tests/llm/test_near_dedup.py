from random import Random

import pytest

from haulscope.llm import near_dedup
from haulscope.llm.near_dedup import SimilarityThreshold, near_duplicates
from haulscope.llm.queries import near_duplicate_groups
from tests.llm.brute_force import find_near_duplicate_groups
from tests.llm.corpora import (
    make_documents_df,
    generate_random_text,
    replace_random_words,
)
from tests.support import to_tuples


def collect_near_duplicate_groups(spark, texts, threshold):
    return sorted(
        to_tuples(near_duplicates(make_documents_df(spark, texts), threshold))
    )


def test_groups_match_brute_force(spark, corpus):
    folder, texts = corpus
    assert sorted(
        to_tuples(near_duplicate_groups(spark, folder))
    ) == find_near_duplicate_groups(texts, 3, 85)


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    def make_words(start, end):
        return " ".join(f"w{i}" for i in range(start, end))

    texts = {
        1: make_words(0, 800),
        2: make_words(0, 1000),
        3: make_words(200, 1000),
        4: make_words(100, 899),
    }
    texts |= {5: "a b c d", 6: "a b c d e", 7: "a b c"}
    actual = collect_near_duplicate_groups(
        spark, texts, SimilarityThreshold(shingle_words=1, min_percent=80)
    )
    assert [row[2] for row in actual] == [1, 1, 1, 4, 5, 5, 7]


def test_no_false_negatives_among_many_variants_near_threshold(cluster_like):
    rng = Random(2)
    variants = [generate_random_text(rng, 120), generate_random_text(rng, 40)]
    for _ in range(300):
        variants.append(
            replace_random_words(rng, rng.choice(variants), rng.randint(1, 4))
        )
    rng.shuffle(variants)
    texts = dict(enumerate(variants))
    assert collect_near_duplicate_groups(
        cluster_like, texts, SimilarityThreshold(3, 85)
    ) == find_near_duplicate_groups(texts, 3, 85)


def test_large_groups_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = Random(3)
    pair_counts = []
    original_plausible = near_dedup._plausible
    base_text = generate_random_text(rng, 200)
    passage = generate_random_text(rng, 100)
    variants = [replace_random_words(rng, base_text, 1) for _ in range(400)]
    texts = dict(
        enumerate(
            variants
            + [f"{passage} {generate_random_text(rng, 14)}" for _ in range(400)]
        )
    )

    def plausible_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_plausible(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_plausible", plausible_spy)
    actual = collect_near_duplicate_groups(spark, texts, SimilarityThreshold())
    assert [row[2] for row in actual] == [0] * 400 + list(range(400, 800))
    assert sum(pair_counts) < 3 * len(texts)


def test_pages_with_shared_paragraphs_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = Random(4)
    pair_counts = {}
    original_plausible = near_dedup._plausible
    paragraphs = [generate_random_text(rng, 30) for _ in range(30)]

    def plausible_spy(pairs_df, *args):
        pair_counts[len(texts)] = pair_counts.get(len(texts), 0) + pairs_df.count()
        return original_plausible(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_plausible", plausible_spy)
    for n_pages in (1600, 400):
        pages = [rng.sample(paragraphs, 10) for _ in range(n_pages)]
        pages += [page[1:] for page in pages[::40]] + [
            page[::-1] for page in pages[1::40]
        ]
        texts = dict(enumerate(map(" ".join, pages)))
        actual = collect_near_duplicate_groups(spark, texts, SimilarityThreshold(3, 85))
    assert (
        actual == find_near_duplicate_groups(texts, 3, 85)
        and sum(not row[3] for row in actual) >= 20
    )
    assert pair_counts[1680] < 6 * pair_counts[420] and pair_counts[1680] < 20 * 1680


def test_rejects_sketch_too_small_for_threshold():
    with pytest.raises(ValueError, match="too small"):
        SimilarityThreshold(min_percent=30, sketch_size=16)
