import math
import re
from random import Random

import numpy as np
import pytest

from haulscope.llm.corpus import read_corpus_table
from haulscope.llm.queries import toxicity_severity
from haulscope.llm.toxicity import (
    TrainingExamples,
    SeverityModel,
    fit_severity_model,
    collect_training_examples,
    fit_model_from_labels,
    score_severity,
)
from tests.llm.corpora import make_documents_df, generate_random_text
from tests.support import to_multiset, make_df, get_sample_data_path, to_tuples


def test_classifies_held_out_documents_accurately(spark):
    documents_df, labels_df = (
        read_corpus_table(spark, get_sample_data_path("sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = fit_model_from_labels(documents_df, labels_df.filter("doc_id % 4 != 0"))
    held_out_df = labels_df.filter("doc_id % 4 = 0").selectExpr(
        "doc_id", "toxic = 1 AS label"
    )
    confusion = to_multiset(
        score_severity(documents_df, model).join(held_out_df, "doc_id"),
        "label",
        "toxic",
    )
    assert confusion[True, True] > 0.9 * (
        confusion[True, True] + confusion[True, False]
    )
    assert confusion[False, True] < 0.005 * confusion[False, False]
    assert len(model.thresholds) == 2


def test_small_training_set_achieves_high_recall(spark):
    documents_df, labels_df = (
        read_corpus_table(spark, get_sample_data_path("sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = fit_model_from_labels(documents_df, labels_df.filter("doc_id % 8 = 0"))
    held_out_df = labels_df.filter("doc_id % 8 != 0").selectExpr(
        "doc_id", "toxic = 1 AS label"
    )
    confusion = to_multiset(
        score_severity(documents_df, model).join(held_out_df, "doc_id"),
        "label",
        "toxic",
    )
    assert confusion[True, True] > 0.8 * (
        confusion[True, True] + confusion[True, False]
    )
    assert confusion[False, True] < 0.01 * confusion[False, False]


def compute_reference_score(text: str, weights: dict[str, float]) -> float:
    words = set(re.findall(r"[^\W_]+", text.lower()))
    stems = [
        f"{word[:length]}-" for word in words for length in (4, 5) if len(word) > length
    ]
    return sum(weights.get(feature, 0) for feature in [*words, *stems])


def test_scores_match_reference_and_padding_never_lowers_them(
    spark, sample, sample_texts
):
    tables = (
        read_corpus_table(spark, sample, name) for name in ("documents", "labels")
    )
    model = fit_model_from_labels(*tables)
    padding = " ".join(map(str, range(1500)))
    texts = sample_texts | {
        -1 - doc_id: f"{text} {padding}" for doc_id, text in sample_texts.items()
    }
    scored_df = score_severity(make_documents_df(spark, texts), model)
    severities = dict(to_tuples(scored_df, "doc_id", "expected_severity"))
    scores = {
        doc_id: compute_reference_score(text, model.weights)
        for doc_id, text in texts.items()
    }
    assert severities == pytest.approx(
        {
            doc_id: sum(
                1 / (1 + math.exp(threshold - scores[doc_id]))
                for threshold in model.thresholds
            )
            for doc_id in texts
        }
    )
    assert all(severities[-1 - doc_id] >= severities[doc_id] for doc_id in sample_texts)
    assert max(severities.values()) > 1.5


def test_stem_is_counted_once_per_distinct_word(spark):
    # These made-up words are placeholders for variants of a single insult.
    variants = [f"grawl{n}" for n in range(20)]
    filler = [f"w{n}" for n in range(300)]
    words_by_doc = {
        1: ["grawl"],
        2: variants[:3] * 2,
        3: variants[:3] + filler,
        4: variants,
        5: variants[:1] + filler,
    }
    documents_df = make_documents_df(
        spark, {doc_id: " ".join(words) for doc_id, words in words_by_doc.items()}
    )
    scores_df = documents_df.select(
        "doc_id", SeverityModel({"grawl-": 1.0}, [0.0]).score().alias("sum")
    )
    assert dict(to_tuples(scores_df)) == {1: 0, 2: 3, 3: 3, 4: 20, 5: 1}


def test_fits_model_when_all_documents_share_a_template(spark):
    # The made-up word is a placeholder for an insult.
    template = generate_random_text(Random(3), 300)
    texts = {n: f"{template} {n} {'grawlix' * (n % 2)}" for n in range(600)}
    documents_df = make_documents_df(spark, texts)
    labels_df = make_df(
        spark, "doc_id long, toxic int", [(n, n % 2) for n in range(400)]
    )
    scored_df = score_severity(
        documents_df, fit_model_from_labels(documents_df, labels_df)
    )
    assert sorted(to_tuples(scored_df, "doc_id", "toxic")) == [
        (n, n % 2 == 1) for n in texts
    ]


def test_score_equal_to_threshold_is_not_toxic(spark):
    model = SeverityModel({"a": 2.0, "b": 0.5}, [2.0])
    texts = {1: "a", 2: "a b"}
    scored_df = score_severity(make_documents_df(spark, texts), model, reject_above=0.5)
    assert sorted(to_tuples(scored_df, "doc_id", "toxic")) == [(1, False), (2, True)]


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(1)
    has_word = rng.random((6000, 3)) < 0.4
    grades = np.searchsorted(
        [1, 2.5, 4], has_word @ [3, 1.5, 0] + rng.logistic(size=6000)
    )
    examples = TrainingExamples(list("abc"), *has_word.nonzero(), grades, np.ones(6000))
    model = fit_severity_model(examples)
    assert [model.weights.get(word, 0) for word in "abc"] == pytest.approx(
        [3, 1.5, 0], abs=0.2
    )
    assert model.thresholds == pytest.approx([1, 2.5, 4], abs=0.2)


def test_expected_severity_matches_grades_despite_padding(spark):
    # These made-up words are placeholders for insults of increasing severity.
    rng = Random(2)
    insults = ["", "nittle", "jarn", "quimp"]
    texts = {n: f"{generate_random_text(rng, 20)} {insults[n % 4]}" for n in range(200)}
    grades_df = make_df(spark, "doc_id long, grade int", [(n, n % 4) for n in texts])
    examples = collect_training_examples(
        make_documents_df(spark, texts), grades_df, max_examples=150
    )
    assert examples.counts.sum() <= 150
    unseen_texts = {
        n: f"{'calm ' * 5000} {insult.upper()}!" for n, insult in enumerate(insults)
    }
    scored_df = score_severity(
        make_documents_df(spark, unseen_texts), fit_severity_model(examples)
    )
    for doc_id, expected_severity, grade, _, toxic in to_tuples(scored_df):
        assert expected_severity == pytest.approx(doc_id, abs=0.2)
        assert (grade, toxic) == (doc_id, doc_id > 0)


def test_handles_edge_case_rows_and_labels(spark, odd_corpus, odd_texts):
    actual = sorted(to_tuples(toxicity_severity(spark, odd_corpus), "doc_id", "toxic"))
    assert actual == [(doc_id, "grawlix" in text) for doc_id, text in odd_texts.items()]


def test_flags_nothing_without_positive_labels(spark):
    documents_df = make_documents_df(spark, {1: "any text", 2: None})
    model = fit_model_from_labels(
        documents_df, make_df(spark, "doc_id long, toxic int", [(1, 0)])
    )
    assert to_multiset(
        score_severity(documents_df, model), "expected_severity", "toxic"
    ) == {(0, False): 2}
