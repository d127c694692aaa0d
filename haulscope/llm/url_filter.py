"""Classify URLs using static rules and a learned tree of path templates for each host.

Numbers and long hexadecimal ids in a path are first replaced with wildcards. The tree is then built
top-down from the host, with no depth limit. At each node, a segment gets its own branch only if its
labels deviate significantly from its siblings' majority label. These branches are merged with each
other when their labels do not differ significantly. All other segments, including names and slugs
too rare to test, are merged into the ``*`` branch. Merged branches pool their subtrees.

Each Spark pass advances every node to the next level that has an outlier segment, so the number of
passes depends on the number of splits along a path rather than on its length.

Each path maps to one template. A template is blocked if its bad-label rate, smoothed towards the
rate for the rest of its host, exceeds a threshold. The tree is built from label counts per distinct
path shape.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    format_string,
    get,
    lag,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    repeat,
    size,
    split,
    sqrt,
    struct,
    try_divide,
    when,
)

from haulscope.functions.text import ascii_lower
from haulscope.llm.corpus import deduplicate_by_id
from haulscope.llm.steps import checkpoint_to_storage
from haulscope.operators.joins import attach
from haulscope.operators.summaries import union_all


class UrlRule(NamedTuple):
    """An ``allow`` or ``block`` rule for a host and its subdomains, matching ``path`` as a prefix."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TemplateTreeSettings:
    """Settings for learning path templates.

    Attributes:
        min_labels: Minimum number of labelled pages a segment needs to get its own branch.
        min_errors: Number of standard errors by which a segment's bad rate must differ from its
            siblings'.
        smoothing: Weight of the prior, in labels, when smoothing a template's rate towards its
            host's, a host's rate towards the overall rate, and the overall rate towards 0.
        reject_above: Smoothed bad rate above which a template is blocked.
    """

    min_labels: int = 5
    min_errors: float = 3.0
    smoothing: float = 4.0
    reject_above: float = 0.6


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    settings: TemplateTreeSettings = TemplateTreeSettings(),
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``bad_share``.

    ``pages`` has ``page_id``, ``url`` and ``is_bad``, which is null for unlabelled pages. The
    longest matching rule sets the verdict, with ties going to the first rule. If no rule matches,
    the template's verdict is used.

    URLs that are null or lack ``://`` get an empty host and path, and long URLs are not truncated.
    A template is allowed if there are no labels at all or its rate equals the threshold. Rows with
    a null id are dropped, ids are deduplicated, other columns are ignored, and empty input returns
    no rows.
    """
    parsed = checkpoint_to_storage(_parse_urls(pages))
    shapes = parsed.groupBy("shape", "host", "segments").agg(
        count("is_bad").alias("labels"), count_if("is_bad").alias("bad")
    )
    bad_rates = _compute_bad_rates(
        _assign_templates(shapes, settings), settings.smoothing
    )
    scored = attach(parsed.drop("segments"), bad_rates, "shape")
    rule = _longest_matching_rule(rules)
    template_verdict = when(
        col("bad_share") > settings.reject_above, "block"
    ).otherwise("allow")
    return scored.select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        coalesce(rule["verdict"], template_verdict).alias("verdict"),
        "template",
        "bad_share",
    )


def _parse_urls(pages: DataFrame) -> DataFrame:
    """Extract ``host`` and ``path``, plus ``segments`` and ``shape`` (host + path) with ids masked."""

    def extract_url_part(group: int) -> Column:
        return coalesce(regexp_extract("url", "://([^/?#]*)([^?#]*)", group), lit(""))

    deduplicated = deduplicate_by_id(
        pages.select("page_id", "url", "is_bad"), "page_id", "url"
    )
    parsed = deduplicated.select(
        "page_id",
        "is_bad",
        ascii_lower(extract_url_part(1)).alias("host"),
        extract_url_part(2).alias("path"),
    )
    hex_id_pattern = (
        r"(?<![0-9A-Za-z-])(?=[A-Fa-f-]*+[0-9])[0-9A-Fa-f-]{12,}+(?![A-Za-z])"
    )
    masked_path = regexp_replace(
        regexp_replace("path", hex_id_pattern, "{id}"), "[0-9]+", "{n}"
    )
    segments = F.filter(split(masked_path, "/"), lambda _, index: index > 0)
    return parsed.withColumns(
        {"shape": concat("host", masked_path), "segments": segments}
    )


def _assign_templates(shapes: DataFrame, settings: TemplateTreeSettings) -> DataFrame:
    """Build the tree. An active shape's ``template`` covers its first ``depth`` segments."""
    n_segments = size("segments")
    level = col("level")

    def pad_with_wildcards(depth: Column) -> Column:
        return concat("template", repeat(lit("/*"), depth - col("depth")))

    active = checkpoint_to_storage(
        shapes.withColumns({"template": col("host"), "depth": lit(0)})
    )
    completed = []
    while not (outliers := _find_outlier_segments(active, settings)).isEmpty():
        splits = checkpoint_to_storage(
            outliers.groupBy("template").agg(F.min(level).alias("level"))
        )
        branches = _merge_sibling_segments(
            attach(outliers, splits, ["template", "level"]), settings.min_errors
        )
        with_splits = attach(active, splits, "template", "left")
        reaches_split = coalesce(level < n_segments, lit(False))
        completed.append(with_splits.filter(~reaches_split).drop("level"))

        to_split = with_splits.filter(reaches_split).withColumn(
            "segment", get("segments", level)
        )
        with_branches = attach(
            to_split, branches, ["template", "segment"], "left", like=active
        )
        child_template = concat_ws(
            "/", pad_with_wildcards(level), coalesce("branch", lit("*"))
        )
        next_active = with_branches.withColumns(
            {"template": child_template, "depth": level + 1}
        )
        active = checkpoint_to_storage(next_active.select(active.columns))
    return checkpoint_to_storage(
        union_all([*completed, active]).withColumn(
            "template", pad_with_wildcards(n_segments)
        )
    )


def _find_outlier_segments(
    shapes: DataFrame, settings: TemplateTreeSettings
) -> DataFrame:
    """Find the segments that deviate from their siblings, per ``template`` and remaining ``level``."""
    node_keys = ["template", "level"]
    exploded = shapes.select("*", posexplode("segments").alias("level", "segment"))
    branches = checkpoint_to_storage(
        _aggregate_label_counts(
            exploded.filter("labels > 0 AND level >= depth"), "segment", *node_keys
        )
    )
    parents = _aggregate_label_counts(branches, *node_keys).toDF(
        *node_keys, "all_labels", "all_bad"
    )
    candidates = attach(
        branches.filter(col("labels") >= settings.min_labels), parents, node_keys
    )

    # Two-proportion z-test against the pooled siblings. It is one-sided because a branch that agrees
    # with the node's majority only differs from the pool due to the branches that disagree.
    labels = col("labels")
    pooled_rate = try_divide("all_bad", "all_labels")
    variance = (
        labels
        * pooled_rate
        * (1 - pooled_rate)
        * (1 - try_divide(labels, "all_labels"))
    )
    deviation = (col("bad") - labels * pooled_rate) * when(
        pooled_rate > 0.5, -1
    ).otherwise(1)
    return checkpoint_to_storage(
        candidates.filter(
            (variance > 0) & (deviation > settings.min_errors * sqrt(variance))
        )
    )


def _merge_sibling_segments(siblings: DataFrame, min_errors: float) -> DataFrame:
    """Assign each segment a ``branch``: its own name, or a merged name such as ``{ads+2}``.

    A merged name shows the first segment and the number of others. Siblings are bucketed by their
    percentage of bad pages, which limits each node to 101 rows. Adjacent buckets share a branch
    unless a two-proportion z-test finds a significant difference.
    """
    bucketed = siblings.withColumn("percent", expr("100 * bad div labels"))
    percent_window = Window.partitionBy("template").orderBy("percent")
    bad, labels = col("bad"), col("labels")
    prev_bad = lag(bad).over(percent_window)
    prev_labels = lag(labels).over(percent_window)
    pooled_rate = (bad + prev_bad) / (labels + prev_labels)
    std_error = sqrt(pooled_rate * (1 - pooled_rate) * (1 / labels + 1 / prev_labels))
    branch_window = Window.partitionBy("template", "number")
    first_segment = F.min("first").over(branch_window)
    n_others = F.sum("size").over(branch_window) - 1
    branch = when(n_others == 0, first_segment).otherwise(
        format_string("{%s+%d}", first_segment, n_others)
    )
    buckets = (
        bucketed.groupBy("template", "percent")
        .agg(
            *_label_count_aggregates(),
            F.min("segment").alias("first"),
            count("*").alias("size"),
        )
        .withColumn(
            "differs", bad / labels - prev_bad / prev_labels > min_errors * std_error
        )
        .withColumn("number", count_if("differs").over(percent_window))
        .select("template", "percent", branch.alias("branch"))
    )
    with_branches = attach(bucketed, buckets, ["template", "percent"])
    return checkpoint_to_storage(with_branches.select("template", "segment", "branch"))


def _compute_bad_rates(shapes: DataFrame, smoothing: float) -> DataFrame:
    """Return each ``shape`` with its ``template`` and that template's smoothed ``bad_share``."""

    def smooth_rate(bad: Column, labels: Column, prior: Column) -> Column:
        return (bad + smoothing * prior) / (labels + smoothing)

    bad, labels = col("bad"), col("labels")
    templates = checkpoint_to_storage(
        _aggregate_label_counts(shapes, "template", "host")
    )
    overall_rate = templates.agg(F.sum(bad) / (F.sum(labels) + smoothing)).scalar()
    hosts = _aggregate_label_counts(templates, "host").toDF(
        "host", "host_labels", "host_bad"
    )
    rest_of_host_rate = smooth_rate(
        col("host_bad") - bad, col("host_labels") - labels, overall_rate
    )
    bad_rates = attach(templates, hosts, "host").select(
        "template", smooth_rate(bad, labels, rest_of_host_rate).alias("bad_share")
    )
    return checkpoint_to_storage(
        attach(
            shapes.select("shape", "template"),
            checkpoint_to_storage(bad_rates),
            "template",
        )
    )


def _aggregate_label_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*_label_count_aggregates())


def _label_count_aggregates() -> list[Column]:
    return [F.sum("labels").alias("labels"), F.sum("bad").alias("bad")]


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null if none matches."""
    host, path = col("host"), col("path")
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )
