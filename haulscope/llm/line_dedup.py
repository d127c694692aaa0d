"""Remove boilerplate: lines that appear on many distinct sites.

Each line hash gets a HyperLogLog sketch of its sites. Sketches are merged before and after the
shuffle, so a line that appears on every page costs one small sketch per task. Lines whose estimate
is far from the threshold are classified directly. Only lines near the threshold need an exact
distinct count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from haulscope.llm.corpus import WHITESPACE, select_document_texts, join_document_arrays
from haulscope.llm.steps import checkpoint_to_storage, stores_result
from haulscope.operators.joins import attach

MIN_SITES = 5
SKETCH_BITS = 12
# Estimates within this many standard errors (plus one site) of the threshold are recounted exactly.
MARGIN_STD_ERRORS = 6


def remove_boilerplate(
    documents: DataFrame,
    site: str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Return ``doc_id``, cleaned ``text``, original ``n_lines`` and ``n_removed`` per document.

    A line is removed from all documents if it appears under at least ``min_sites`` distinct values
    of the ``site`` column. Lines are split on line feeds and compared after trimming ASCII
    whitespace. Each sketch has up to ``2 ** sketch_bits`` registers.

    Blank lines are always kept. Null texts become empty and have no lines, and long texts are not
    truncated. All null sites count as one site. Rows with a null id are dropped, duplicate ids
    count once, other columns are ignored, and empty input gives an empty result.
    """
    with_site = documents.select("doc_id", "text", col(site).alias("site"))
    texts = select_document_texts(with_site, "site")
    boilerplate = _find_boilerplate_positions(texts, min_sites, sketch_bits)
    joined = join_document_arrays(texts, boilerplate, element_bytes=4).withColumn(
        "lines", _lines()
    )
    kept_positions = array_except(sequence(lit(0), size("lines") - 1), "places")
    cleaned_text = array_join(
        transform(kept_positions, lambda pos: col("lines")[pos]), "\n"
    )
    n_lines = when(col("text") == "", 0).otherwise(size("lines"))
    return joined.select(
        "doc_id",
        when(col("places").isNull(), col("text")).otherwise(cleaned_text).alias("text"),
        n_lines.cast("bigint").alias("n_lines"),
        coalesce(array_size("places"), lit(0)).cast("bigint").alias("n_removed"),
    )


@stores_result
def _find_boilerplate_positions(
    texts: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return ``doc_id`` and boilerplate line indices (``places``) for each affected document."""
    trimmed_line = btrim("line", lit(WHITESPACE))
    line_hash = substring(unhex(sha2(trimmed_line, 256)), 1, 16)
    lines = checkpoint_to_storage(
        texts.select("doc_id", "site", posexplode(_lines()).alias("place", "line"))
        .filter(col("line").rlike(f"[^{WHITESPACE}]"))
        .select(
            "doc_id",
            "place",
            xxhash64("site").alias("site"),
            line_hash.alias("line_hash"),
        )
    )
    boilerplate = attach(
        lines,
        _find_cross_site_lines(lines, min_sites, sketch_bits),
        "line_hash",
        "left_semi",
    )
    return boilerplate.groupBy("doc_id").agg(collect_list("place").alias("places"))


def _find_cross_site_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return the ``line_hash`` of each line that appears on at least ``min_sites`` sites."""
    margin = 1 + MARGIN_STD_ERRORS * 1.04 / 2 ** (sketch_bits / 2) * min_sites
    estimate = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits))
    approx_counts = lines.groupBy("line_hash").agg(estimate.alias("sites"))
    candidates = checkpoint_to_storage(
        approx_counts.filter(col("sites") >= min_sites - margin)
    )
    is_above_margin = col("sites") > min_sites + margin

    borderline = attach(
        lines, candidates.filter(~is_above_margin), "line_hash", "left_semi"
    )
    exact_counts = borderline.groupBy("line_hash").agg(
        count_distinct("site").alias("sites")
    )
    confirmed = exact_counts.filter(col("sites") >= min_sites)
    return checkpoint_to_storage(
        candidates.filter(is_above_margin).unionByName(confirmed).select("line_hash")
    )


def _lines() -> Column:
    return split("text", "\n")
