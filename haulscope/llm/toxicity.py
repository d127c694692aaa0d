"""Toxicity scoring with cumulative-link ordinal regression (McCullagh, 1980) on a bag of words.

A text's score is the sum of the weights of its distinct words. All grades share these weights and
differ by ordered thresholds: ``P(grade > k) = sigmoid(score - thresholds[k])``. Each distinct word
also adds the weights of its stems, so the model generalises to word forms that do not appear in the
labelled documents.

Weights are non-negative and independent of context, so adding words never lowers a score. Every
word and stem in the training examples is a candidate feature; an L1 penalty keeps only the
informative ones. Training uses a bounded sample of the labelled documents, and scoring is a single
projection over all documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exp,
    explode,
    lit,
    lower,
    map_from_arrays,
    posexplode,
    signum,
    sort_array,
    split,
    transform,
)

from haulscope.functions.chance import DEFAULT_SEED, ticket
from haulscope.llm.corpus import select_document_texts, deduplicate_by_id
from haulscope.llm.steps import checkpoint_to_storage

MAX_EXAMPLES = 20_000
# A stem is a prefix of a longer word, with one of these lengths.
STEM_LENGTHS = (4, 5)
# L1 penalty: the log-likelihood gain required per unit of weight.
REGULARIZATION_STRENGTH = 0.5
# Feature selection penalty: a fixed cost plus a number of standard errors of the word's count in
# non-toxic texts. Common words are penalised more, so text length alone does not raise a score.
ENTRY_PRICE, ENTRY_ERRORS = 2.0, 4.0
# Fraction of words dropped at each step when training on binary labels. Insults co-occur, so without
# dropout the most common few would explain the whole sample and leave the rest with zero weight.
DROPOUT_RATE = 0.65
TRAINING_STEPS = 400
LEARNING_RATE = 0.5
MIN_THRESHOLD_GAP = 0.01
# Assumes that keeping a toxic document costs four times as much as dropping a non-toxic one.
REJECTION_THRESHOLD = 0.2
# Ensures a text is rejected for its own words, not just because the toxic base rate is high.
MIN_TOXIC_SCORE = 1.0


@dataclass(frozen=True)
class TrainingExamples:
    """Distinct labelled examples and their counts. Example ``rows[i]`` has word ``columns[i]``."""

    vocabulary: list[str]
    rows: np.ndarray
    columns: np.ndarray
    grades: np.ndarray
    counts: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], len(self.grades))


@dataclass(frozen=True)
class SeverityModel:
    """Non-zero word weights, and one threshold between each pair of consecutive grades."""

    weights: dict[str, float]
    thresholds: list[float]

    def score(self) -> Column:
        """Sum the weights of the distinct words in the ``text`` column and of their stems."""
        vocabulary = _array_literal(list(self.weights), "string")
        weights = map_from_arrays(
            vocabulary, _array_literal(list(self.weights.values()), "double")
        )
        prefix_length = min(STEM_LENGTHS)
        prefixes = sorted({word[:prefix_length] for word in self.weights})
        candidates = F.filter(
            _distinct_words(), lambda word: word.substr(1, prefix_length).isin(prefixes)
        )
        matches = F.filter(
            _let(candidates, _with_stems), lambda word: word.isin(*self.weights)
        )
        return aggregate(matches, lit(0.0), lambda total, word: total + weights[word])

    def rejects(self, score: Column, reject_above: float) -> Column:
        first_threshold = self.thresholds[0] if self.thresholds else math.inf
        log_odds = math.log(reject_above / (1 - reject_above))
        return score > max(first_threshold + log_odds, MIN_TOXIC_SCORE)


def collect_training_examples(
    documents: DataFrame, grades: DataFrame, max_examples: int = MAX_EXAMPLES
) -> TrainingExamples:
    """Collect up to ``max_examples`` graded documents as bags of words that pass feature selection.

    ``grades`` has ``doc_id`` and ``grade``: 0 for non-toxic, and small positive integers for
    increasing severity. Null grades, negative grades and grades of unknown documents are ignored.
    If a document has several grades, the highest is used.
    """
    texts = select_document_texts(documents)
    sampled_grades = (
        grades.filter("grade >= 0")
        .groupBy("doc_id")
        .agg(F.max("grade").cast("int").alias("grade"))
        .join(texts.select("doc_id"), "doc_id", "left_semi")
        .orderBy(ticket("doc_id", DEFAULT_SEED, "toxicity"))
        .limit(max_examples)
    )
    graded_texts = texts.join(broadcast(sampled_grades), "doc_id")
    sample = checkpoint_to_storage(
        graded_texts.select("doc_id", "grade", _distinct_words().alias("words"))
    )
    occurrences = sample.select(
        "doc_id", "grade", explode(_with_stems(col("words"))).alias("word")
    )
    vocabulary = _select_vocabulary(
        occurrences, sample.agg(avg(signum("grade"))).first()[0] or 0.0
    )

    word_index = documents.sparkSession.range(1).select(
        posexplode(_array_literal(vocabulary, "string")).alias("column", "word")
    )
    example_counts = (
        occurrences.join(broadcast(word_index), "word", "left")
        .groupBy("doc_id", "grade")
        .agg(sort_array(collect_list("column")).alias("columns"))
        .groupBy("grade", "columns")
        .agg(count("*").alias("count"), F.min("doc_id").alias("doc_id"))
    )
    return _to_training_examples(vocabulary, example_counts.toArrow().sort_by("doc_id"))


def split_by_severity(examples: TrainingExamples) -> TrainingExamples:
    """Refine binary labels into grades 0 (non-toxic), 1 (mild) and 2 (severe).

    The labels determine which examples are toxic. A toxic example is graded severe if a binary
    model scores it above the median of the toxic examples.
    """
    is_toxic = examples.grades > 0
    if not is_toxic.any():
        return examples
    scores = examples.scores(
        _fit_parameters(examples, _dropout_adjusted_penalties(examples), DROPOUT_RATE)[
            0
        ]
    )
    median = np.median(np.repeat(scores[is_toxic], examples.counts[is_toxic]))
    return replace(examples, grades=is_toxic * (1 + (scores > median)))


def fit_severity_model(
    examples: TrainingExamples,
    penalty: float | np.ndarray = REGULARIZATION_STRENGTH,
    dropout: float = 0.0,
) -> SeverityModel:
    """Fit by penalised maximum likelihood. With no toxic examples, the model flags nothing."""
    weights, thresholds = _fit_parameters(examples, penalty, dropout)
    nonzero_weights = {
        word: float(weight)
        for word, weight in zip(examples.vocabulary, weights)
        if weight > 0
    }
    return SeverityModel(nonzero_weights, thresholds.tolist())


def fit_model_from_labels(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> SeverityModel:
    """Fit a three-grade model from ``doc_id`` and ``toxic`` labels (1, 0, or null if unknown)."""
    grades = labels.select("doc_id", col("toxic").cast("int").alias("grade"))
    examples = split_by_severity(
        collect_training_examples(documents, grades, max_examples)
    )
    return fit_severity_model(
        examples, _dropout_adjusted_penalties(examples), DROPOUT_RATE
    )


def score_severity(
    documents: DataFrame,
    model: SeverityModel,
    reject_above: float = REJECTION_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``expected_severity``, ``grade``, ``toxic_probability`` and ``toxic``.

    ``grade`` is the median of the predicted grade distribution. A document is toxic if
    ``P(grade > 0)`` exceeds ``reject_above`` and its score exceeds ``MIN_TOXIC_SCORE``; both
    comparisons are strict.

    Null texts are scored as empty, and long texts are not truncated. Rows with a null id are
    dropped, ids are deduplicated, other columns are ignored, and empty input returns no rows.
    """
    exceedance_probs = [
        1 / (1 + exp(threshold - col("score"))) for threshold in model.thresholds
    ]
    exceedance_probs = exceedance_probs or [lit(0.0)]
    scored = select_document_texts(documents).select(
        "doc_id", model.score().alias("score")
    )
    return scored.select(
        "doc_id",
        sum(exceedance_probs).alias("expected_severity"),
        sum((prob > 0.5).cast("int") for prob in exceedance_probs).alias("grade"),
        exceedance_probs[0].alias("toxic_probability"),
        model.rejects(col("score"), reject_above).alias("toxic"),
    )


def remove_toxic_documents(
    documents: DataFrame,
    model: SeverityModel,
    reject_above: float = REJECTION_THRESHOLD,
) -> DataFrame:
    """Return the full rows that :func:`score_severity` would not flag, without shuffling text."""
    return deduplicate_by_id(documents).filter(
        ~model.rejects(model.score(), reject_above)
    )


def _distinct_words() -> Column:
    return array_distinct(split(lower(coalesce("text", lit(""))), r"[^\p{L}\p{N}]+"))


def _with_stems(words: Column) -> Column:
    """Return the words followed by their stems, each formatted as ``stem-``."""

    def extract_stems(length: int) -> Column:
        longer_words = F.filter(words, lambda word: F.length(word) > length)
        return transform(
            longer_words, lambda word: concat(word.substr(1, length), lit("-"))
        )

    return concat(words, *map(extract_stems, STEM_LENGTHS))


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than per element inside a lambda."""
    return transform(array(value), func)[0]


def _array_literal(values: list, data_type: str) -> Column:
    """Build a constant array from a single string, because one literal per element is slow."""
    elements = split(lit(" ".join(map(str, values))), " ") if values else array()
    return elements.cast(f"array<{data_type}>")


def _selection_penalty(
    non_toxic_count: Column | np.ndarray, toxic_rate: float
) -> Column | np.ndarray:
    odds = toxic_rate / (1 - toxic_rate) if toxic_rate < 1 else 0.0
    return ENTRY_PRICE + ENTRY_ERRORS * (non_toxic_count * odds) ** 0.5


def _dropout_adjusted_penalties(examples: TrainingExamples) -> np.ndarray:
    """Return the per-word selection penalties, scaled by the fraction of words that dropout keeps."""
    non_toxic_counts = examples.counts * (examples.grades == 0)
    word_counts = np.bincount(
        examples.columns, non_toxic_counts[examples.rows], len(examples.vocabulary)
    )
    return (1 - DROPOUT_RATE) * _selection_penalty(
        word_counts, 1 - non_toxic_counts.sum() / max(examples.counts.sum(), 1)
    )


def _select_vocabulary(occurrences: DataFrame, toxic_rate: float) -> list[str]:
    """Return the words whose log-likelihood gradient at zero weights exceeds their penalty."""
    non_toxic_count = count_if(col("grade") == 0)
    gradient = count("*") * (1 - toxic_rate) - non_toxic_count
    exceeds_penalty = (
        gradient > _selection_penalty(non_toxic_count, toxic_rate)
    ).alias("repays")
    selected_words = (
        occurrences.groupBy("word").agg(exceeds_penalty).filter("repays AND word != ''")
    )
    return sorted(row.word for row in selected_words.collect())


def _to_training_examples(
    vocabulary: list[str], example_counts: pa.Table
) -> TrainingExamples:
    columns = example_counts["columns"].combine_chunks()
    return TrainingExamples(
        vocabulary,
        columns.value_parent_indices().to_numpy(),
        columns.flatten().to_numpy(),
        example_counts["grade"].to_numpy(),
        example_counts["count"].to_numpy(),
    )


def _fit_parameters(
    examples: TrainingExamples, penalty: float | np.ndarray, dropout: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and thresholds with dropout, then refit the thresholds without it.

    The parameter vector holds the weights, the first threshold, and the positive gaps between
    consecutive thresholds.
    """
    n_words = len(examples.vocabulary)
    n_thresholds = int(examples.grades.max(initial=0))
    if not n_thresholds:
        return np.zeros(n_words), np.zeros(0)
    rng = np.random.default_rng(DEFAULT_SEED)
    l1_penalties = np.append(np.full(n_words, penalty), np.zeros(n_thresholds))
    lower_bounds = np.repeat(
        [0, -np.inf, MIN_THRESHOLD_GAP], [n_words, 1, n_thresholds - 1]
    )

    def gradient_with_dropout(parameters: np.ndarray) -> np.ndarray:
        keep_indices = np.flatnonzero(rng.random(len(examples.rows)) >= dropout)
        masked = replace(
            examples,
            rows=examples.rows[keep_indices],
            columns=examples.columns[keep_indices],
        )
        return _gradient(masked, *np.split(parameters, [n_words])) + l1_penalties

    initial_parameters = np.repeat([0.0, 1.0], [n_words, n_thresholds])
    weights, gaps = np.split(
        _run_projected_adam(gradient_with_dropout, initial_parameters, lower_bounds),
        [n_words],
    )

    # The weights are now fixed, so each example reduces to one feature whose weight is its score.
    scores = examples.scores(weights)
    indices = np.arange(len(examples.grades))
    scored = replace(examples, rows=indices, columns=indices)
    gaps = _run_projected_adam(
        lambda x: _gradient(scored, scores, x)[len(indices) :],
        gaps,
        lower_bounds[n_words:],
    )
    return weights, np.cumsum(gaps)


def _run_projected_adam(
    gradient_fn: Callable, parameters: np.ndarray, lower_bounds: np.ndarray
) -> np.ndarray:
    """Run projected Adam (Kingma and Ba, 2015) with a learning rate that decays linearly to zero."""
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, TRAINING_STEPS + 1):
        gradient = gradient_fn(parameters)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-6)
        )
        parameters = np.maximum(
            parameters - LEARNING_RATE * (1 - step / TRAINING_STEPS) * direction,
            lower_bounds,
        )
    return parameters


def _gradient(
    examples: TrainingExamples, weights: np.ndarray, gaps: np.ndarray
) -> np.ndarray:
    """Compute the negative log-likelihood gradient for the parameters of :func:`_fit_parameters`."""
    grades, counts = examples.grades, examples.counts
    cutpoints = np.concatenate([[-np.inf], np.cumsum(gaps), [np.inf]])
    scores = examples.scores(weights)
    prob_above = (1 + np.tanh((scores - cutpoints[grades + 1]) / 2)) / 2
    prob_below = (1 + np.tanh((cutpoints[grades] - scores) / 2)) / 2
    gap_term = 1 / np.expm1(np.minimum(np.diff(cutpoints), 500))[grades]

    score_grad = counts * (prob_above - prob_below)
    weight_grad = np.bincount(examples.columns, score_grad[examples.rows], len(weights))
    cutpoint_grad = np.bincount(
        grades, counts * (prob_below + gap_term), len(cutpoints)
    )
    cutpoint_grad -= np.bincount(
        grades + 1, counts * (prob_above + gap_term), len(cutpoints)
    )
    return np.concatenate([weight_grad, np.cumsum(cutpoint_grad[-2:0:-1])[::-1]])
