"""PII detection tests. All names, addresses, numbers and keys in this file are synthetic."""

from random import Random

import numpy as np
import pytest

from haulscope.llm.personal_data import build_masking_edits, detect_pii_spans
from haulscope.llm.queries import personal_data
from haulscope.llm.weak_supervision import fit_vote_classifier
from tests.llm.brute_force import (
    HIGH_CONFIDENCE_PII_PATTERNS,
    find_high_confidence_pii_spans,
    sha256,
)
from tests.llm.corpora import make_documents_df, generate_random_text
from tests.support import make_df, to_tuples


def test_high_confidence_spans_match_brute_force_and_are_subset_of_all_spans(
    spark, corpus
):
    folder, texts = corpus
    rows = sorted(to_tuples(personal_data(spark, folder)))
    assert [row[0] for row in rows] == list(texts)
    for doc_id, *counts, base_sha256, spans, n_spans, has_personal_data in rows:
        assert (n_spans, has_personal_data) == (spans.count(":") / 2, bool(spans))
        expected = find_high_confidence_pii_spans(texts[doc_id])
        serialized_spans = [":".join(map(str, span)) for span in expected]
        assert counts == [
            [span[0] for span in expected].count(kind)
            for kind in HIGH_CONFIDENCE_PII_PATTERNS
        ]
        assert base_sha256 == sha256(",".join(serialized_spans))
        assert [
            span for span in spans.split(",") if span in serialized_spans
        ] == serialized_spans


def test_linear_time_patterns_match_reference_patterns(spark):
    rng = Random(1)
    fragments = [
        *"a@.-+_ (😀\n",
        "a@b.c",
        "1.",
        "00255.",
        "256.",
        "7",
        "4111",
        "1111 1111",
        "+49 30",
    ]
    texts = {doc_id: "".join(rng.choices(fragments, k=40)) for doc_id in range(1500)}
    spans_df = detect_pii_spans(make_documents_df(spark, texts)).filter("is_certain")
    expected = [
        (doc_id, *span)
        for doc_id, text in texts.items()
        for span in find_high_confidence_pii_spans(text)
    ]
    assert {span[1] for span in expected} == set(HIGH_CONFIDENCE_PII_PATTERNS)
    assert sorted(to_tuples(spans_df, "doc_id", "kind", "start", "end")) == sorted(
        expected
    )


def test_classifier_adds_spans_supported_by_labelers_and_ignores_hard_negatives(
    spark, sample_texts
):
    positives = [
        ("name", "Dear {}, welcome", "Maria Lindqvist"),
        ("phone", "Please call {} today", "(202) 555-0143"),
        ("national_id", "SSN: {}", "123-45-6789"),
        ("card", "paid by amex {}.", "3782 822463 10005"),
        ("bank_account", "IBAN {} thanks", "DE00 1234 5678 9012 3456 78"),
        ("secret", 'token = "{}"', "0a1b2c3d4e5f6a7b8c9d0e1f"),
        ("phone", "call {} now", "+1 (202) 555-0143"),
    ]
    negatives = ["the Apache License", "order 1234567890123456", "2024"]
    negatives.append("commit 0a1b2c3d4e5f6a7b8c9d0e")
    injected_texts = [
        context.format(value) for _, context, value in positives
    ] + negatives
    texts = sample_texts | {-1 - i: text for i, text in enumerate(injected_texts)}
    spans_df = detect_pii_spans(make_documents_df(spark, texts)).filter("doc_id < 0")
    actual = [
        (mask, texts[doc_id][start:end])
        for doc_id, start, end, mask in to_tuples(build_masking_edits(spans_df))
    ]
    assert sorted(actual) == sorted(
        (f"<{kind}>", value) for kind, _, value in positives
    )


def test_classifier_recall_and_precision_per_pii_kind(spark):
    rng, texts, expected = Random(2), {}, set()

    def generate_number(template: str) -> str:
        alphabets = {"#": "123456789", "%": "0123456789abcdef"}
        return "".join(rng.choice(alphabets.get(char, char)) for char in template)

    def generate_word() -> str:
        return generate_random_text(rng, 1, 10**7).title() + "n"

    def add_example(kind: str | None, contexts: list[str], value: str) -> None:
        prefix, suffix = (
            f"{generate_random_text(rng, 9)} {rng.choice(contexts)} and so".split("{}")
        )
        texts[len(texts)] = prefix + value + suffix
        expected.update([(len(texts) - 1, kind, len(prefix), value)] if kind else [])

    for _ in range(60):
        add_example(
            "name",
            ["met {}", "Dear {},"],
            f"{rng.choice(['Olga', 'Diego'])} {generate_word()}",
        )
        add_example(
            "name", ["met {}", "Mrs {}"], f"{generate_word()} {generate_word()}"
        )
        add_example(
            None,
            ["near {}", "under {}"],
            f"{generate_word()} {rng.choice(['City', 'Group', generate_word()])}",
        )
        add_example(
            "phone",
            ["{}", "tel {}"],
            generate_number(rng.choice(["(2##) ###-####", "3##-###-####"])),
        )
        add_example("national_id", ["SSN {}", "{}"], generate_number("1##-##-####"))
        add_example(
            "bank_account",
            ["IBAN {}", "{}"],
            generate_number("DE## #### #### #### #### ##"),
        )
        add_example(
            "ip",
            ["from {}", "[{}]"],
            generate_number(rng.choice(["2%%:%::%#", "2%%%" + ":%%%" * 7])),
        )
        add_example(
            "address",
            ["lives at {}.", "{},"],
            f"{generate_number('##')} {generate_word()} Street",
        )
        add_example(
            "address",
            ["{},"],
            rng.choice(
                [f"{generate_word()}straße 7", f"12 rue de la {generate_word()}"]
            ),
        )
        add_example(
            "secret",
            ['password = "{}"', "pwd: {}"],
            f"{generate_word()}{generate_number('#')}!x",
        )
        add_example(
            "secret", ["token={}", "Bearer {}"], generate_number("a#" + "%" * 30)
        )
        add_example(
            None,
            ["commit {}", "order {}"],
            generate_number(rng.choice(["a#" + "%" * 38, "#" * 12])),
        )
        add_example(
            None,
            ["at {}", "password: <{}>"],
            generate_number(rng.choice(["1#:2#:3#", "19##"])),
        )
    spans_df = detect_pii_spans(make_documents_df(spark, texts))
    actual = set(to_tuples(spans_df, "doc_id", "kind", "start", "value"))
    # One in ten account numbers also matches as a high-confidence card number; exclude those.
    card_doc_ids = {
        doc_id for doc_id, text in texts.items() if find_high_confidence_pii_spans(text)
    }
    actual, expected = (
        {span for span in spans if span[0] not in card_doc_ids}
        for spans in (actual, expected)
    )
    for kind in {span[1] for span in actual | expected}:
        actual_for_kind, expected_for_kind = (
            {s for s in spans if s[1] == kind} for spans in (actual, expected)
        )
        assert len(actual_for_kind & expected_for_kind) >= 0.95 * max(
            len(actual_for_kind), len(expected_for_kind)
        ), kind


def test_merges_overlapping_classifier_spans(spark):
    texts = {1: "ship to 12 Maria Lane Avenue", 2: "password=a1b2c3d4e5f6g7h8i9j0k1!z"}
    spans_df = detect_pii_spans(make_documents_df(spark, texts))
    actual = sorted(to_tuples(spans_df, "doc_id", "start", "end", "value"))
    assert actual == [(1, 8, 28, "12 Maria Lane Avenue"), (2, 9, 33, texts[2][9:])]


def test_learns_labeler_accuracies_without_labels_and_beats_majority_vote(spark):
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.6, 0.6, 0.6])
    true_labels = rng.random(6000) < 0.4
    is_correct = rng.random((6000, 5)) < accuracies
    votes = np.where(is_correct == true_labels[:, None], 1, -1) * (
        rng.random((6000, 5)) < 0.7
    )
    feature = true_labels == (rng.random(6000) < 0.9)
    rows = [
        (0, *row, bool(x), bool(y))
        for row, x, y in zip(votes.tolist(), feature, true_labels)
    ]
    schema = "kind int, a int, b int, c int, d int, e int, trait boolean, truth boolean"
    examples_df = make_df(spark, schema, rows)
    classifier = fit_vote_classifier(examples_df, "kind", 1, list("abcde"), ["trait"])
    assert list(classifier.accuracies.values()) == pytest.approx(accuracies, abs=0.04)
    assert classifier.weights["trait"] > 0.2
    n_correct = examples_df.filter(
        (classifier.probability("kind") > 0.5) == examples_df.truth
    ).count()
    assert n_correct > 1.05 * ((votes.sum(axis=1) > 0) == true_labels).sum()
