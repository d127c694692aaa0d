"""PII detection with weak supervision, using only DataFrame functions.

Regexes generate candidate spans, and format, gazetteer and context labelers vote on each. Labeler
reliability is estimated from their agreement across the corpus, and a classifier trained on the
resulting labels makes the final decision. The texts are read once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    greatest,
    lead,
    left,
    length,
    lit,
    max_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    right,
    sort_array,
    split,
    struct,
    substr,
    when,
    xxhash64,
    zip_with,
)

from haulscope.llm.corpus import select_document_texts
from haulscope.llm.personal_data_rules import (
    DETECTORS,
    Detector,
    labeler_votes,
    dispatch_by_detector,
    span_categorical_features,
    span_features,
)
from haulscope.llm.steps import checkpoint_to_storage
from haulscope.llm.weak_supervision import category_log_odds, fit_vote_classifier

CONTEXT_CHARS = 32
N_BUCKETS = 512


def detect_pii_spans(documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return ``doc_id``, ``kind``, ``start``, ``end``, ``value``, ``is_certain``, ``probability``.

    Offsets are zero-based code points, and ``end`` is exclusive. Spans marked ``is_certain`` are
    always returned: email addresses, IPv4 addresses, card numbers of 16 to 19 digits that pass the
    Luhn check, and international phone numbers of 8 to 15 digits. The classifier adds other
    candidates whose probability exceeds ``threshold``, unless they overlap a certain span. Added
    spans that overlap each other are merged, taking the kind of the most probable span, with ties
    broken by the longest.

    Null and empty texts have no spans, and long texts are not truncated. Rows with a null id are
    dropped, ids are deduplicated, other columns are ignored, and empty input gives an empty result.
    """
    votes = labeler_votes()
    features = span_features()
    categorical_features = span_categorical_features(N_BUCKETS)
    is_certain = dispatch_by_detector(lambda detector: detector.is_certain())
    candidates = checkpoint_to_storage(
        _find_candidate_spans(select_document_texts(documents))
        .withColumn("digits", regexp_replace("value", "[^0-9]+", ""))
        .withColumns(
            {"is_certain": is_certain, **votes, **features, **categorical_features}
        )
        .drop("before", "after", "digits")
    )
    # Deduplicate so that a value copied into many documents counts as one training example.
    training_data = candidates.select(
        "detector", xxhash64("value"), *votes, *features
    ).distinct()
    classifier = fit_vote_classifier(
        training_data, "detector", len(DETECTORS), list(votes), list(features)
    )

    has_vote = greatest(*map(F.abs, votes)) > 0
    vote_probability = classifier.probability("detector").alias("probability")
    voted = candidates.filter(has_vote)
    labeled = voted.select(
        "detector", xxhash64("value"), *categorical_features, vote_probability
    ).distinct()
    log_odds_terms = (
        category_log_odds(labeled, "detector", name, N_BUCKETS)
        for name in categorical_features
    )
    fallback = classifier.probability_without_votes("detector", sum(log_odds_terms))

    scored = candidates.withColumn(
        "probability", when(has_vote, vote_probability).otherwise(fallback)
    )
    accepted = scored.filter(col("is_certain") | (col("probability") > threshold))
    return _merge_overlapping_spans(
        accepted.withColumn("is_covered", _overlaps_certain_span())
        .filter("is_certain OR NOT is_covered")
        .withColumn("kind", dispatch_by_detector(lambda detector: lit(detector.kind)))
    )


def build_masking_edits(spans: DataFrame) -> DataFrame:
    """Build edits for ``token_counts.apply_edits`` that replace each span with ``<kind>``."""
    mask = concat(lit("<"), "kind", lit(">")).alias("replacement")
    return spans.select("doc_id", "start", "end", mask)


def _find_candidate_spans(texts: DataFrame) -> DataFrame:
    """Return each detector's leftmost non-overlapping matches, with their offsets and context.

    Spark returns the matches and the gaps between them but no offsets, so offsets are computed as
    the running sum of gap and match lengths.
    """
    hints = list(dict.fromkeys(detector.hint for detector in DETECTORS))
    texts_with_hints = texts.withColumn(
        "hints", array(*(col("text").rlike(hint) for hint in hints))
    )
    match_arrays = [
        _gaps_and_matches(
            detector_index, detector, col("hints")[hints.index(detector.hint)]
        )
        for detector_index, detector in enumerate(DETECTORS)
    ]
    exploded = texts_with_hints.select(
        "doc_id", posexplode(concat(*match_arrays)).alias("place", "part")
    )
    match_window = Window.partitionBy("doc_id", "detector").orderBy("place")
    end = F.sum(col("gap_length") + length("value")).over(match_window)
    return (
        exploded.select("doc_id", "place", "part.*")
        .withColumns({"end": end, "after": lead("gap_start").over(match_window)})
        .filter("value IS NOT NULL")
        .withColumn("start", col("end") - length("value"))
        .select("doc_id", "detector", "start", "end", "value", "before", "after")
    )


def _gaps_and_matches(
    detector_index: int, detector: Detector, has_hint: Column
) -> Column:
    """Return each match with its preceding gap, followed by the trailing gap with a null value."""

    def build_match_struct(gap: Column, value: Column) -> Column:
        return struct(
            lit(detector_index).alias("detector"),
            length(gap).alias("gap_length"),
            left(gap, lit(1)).alias("gap_start"),
            right(gap, lit(CONTEXT_CHARS)).alias("before"),
            value.alias("value"),
        )

    matches = regexp_extract_all("text", lit(detector.pattern), 0)
    match_structs = zip_with(
        split("text", detector.pattern), matches, build_match_struct
    )
    return when(
        has_hint & col("text").rlike(detector.pattern), match_structs
    ).otherwise(array())


def _overlaps_certain_span() -> Column:
    """Return whether the span overlaps an ``is_certain`` span in the same document."""
    doc_window = Window.partitionBy("doc_id")
    max_certain_end = F.max(when(col("is_certain"), col("end"))).over(
        doc_window.orderBy("start")
    )
    certain_start = when(col("is_certain"), col("start"))
    next_start = F.min(certain_start).over(doc_window.orderBy(desc("start")))
    return coalesce(
        (max_certain_end > col("start")) | (next_start < col("end")), lit(False)
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping classifier-added spans, leaving ``is_certain`` spans unchanged."""
    start, end = col("start"), col("end")
    span_window = Window.partitionBy("doc_id", "is_certain").orderBy(
        start, end, "detector"
    )
    prev_max_end = F.max(end).over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlap_length = when(col("is_certain"), 0).otherwise(
        greatest(prev_max_end - start, lit(0))
    )
    uncovered_suffix = struct(
        start, end, substr("value", col("covered") + 1).alias("text")
    )
    return (
        spans.withColumn("covered", overlap_length.cast("int"))
        .withColumn("run", count_if(col("covered") == 0).over(span_window))
        .groupBy("doc_id", "is_certain", "run")
        .agg(
            max_by("kind", struct("probability", end - start, "kind")).alias("kind"),
            F.min(start).alias("start"),
            F.max(end).alias("end"),
            array_join(sort_array(collect_list(uncovered_suffix))["text"], "").alias(
                "value"
            ),
            F.max("probability").alias("probability"),
        )
        .select("doc_id", "kind", "start", "end", "value", "is_certain", "probability")
    )
