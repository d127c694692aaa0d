"""Reassemble multiline CSV records and recover from unclosed quotes.

A record is *well-formed* if it is properly quoted and has as many fields as its file's header. A
line with an unclosed quote starts a record that extends to the line that closes it. If the result
is not well-formed, the record is treated as truncated and ends before the next line that starts a
well-formed one. Records are always capped at ``max_lines``, so one row cannot consume the rest of
a file.

Files are never scanned sequentially in a single task. Instead, each line computes its *span*: the
lines its record would cover if one started there, which depends only on nearby lines. A line not
covered by an earlier span must start a record, and the few remaining starts are derived from those.
Chunks that no unclosed quote can reach already consist of complete records, so they are neither
shuffled nor materialized again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    explode,
    greatest,
    last,
    least,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from haulscope.operators.chains import find_reachable_nodes
from haulscope.operators.joins import attach
from haulscope.schema import CSV_LINES
from haulscope.session import small_tasks
from haulscope.sources.csv_records import is_header
from haulscope.sources.scratch import materialize, materialize_packed

MAX_RECORD_LINES = 10_000
LINES_PER_CHUNK = 250_000
LINES_PER_TASK = 500_000

_CHUNK_KEY = ["file_id", "chunk"]

# Patterns for detecting a line that ends inside a quoted field. A quote opens a field only as its
# first character, so a stray quote elsewhere invalidates only its own record.
_QUOTED_TEXT_PATTERN = '"(?:[^"]++|"")*+'
_ENDS_IN_QUOTES_PATTERN = (
    rf'^(?:(?:{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_TEXT_PATTERN}\z'
)
_FIELD_PATTERN = rf'(?:{_QUOTED_TEXT_PATTERN}"|[^",]*+)'
_PROPERLY_QUOTED_PATTERN = (
    rf"^(?:{_FIELD_PATTERN},)*+(?:{_FIELD_PATTERN}\r?|{_QUOTED_TEXT_PATTERN})\z"
)


def assemble_records(
    lines_df: DataFrame, max_lines: int = MAX_RECORD_LINES
) -> DataFrame:
    """Merge consecutively numbered lines into records, each numbered by its first line.

    Every line belongs to exactly one record, so no data is lost even if the quoting is malformed.
    The input is scanned several times and should be materialized; the result then does not need to
    be. Headers are materialized separately, so filtering for them does not scan the data lines.
    """
    summary_df = materialize(_summarize_files(lines_df, max_lines))
    headers_df = summary_df.filter(is_header()).select(*CSV_LINES.columns)
    line_count, multiline_tables = summary_df.agg(
        F.sum("count"), collect_set(when(col("reach").isNotNull(), col("table_name")))
    ).first()
    records_df = lines_df.select(*CSV_LINES.columns)
    if multiline_tables:
        spanned_chunks_df = materialize(
            summary_df.select("file_id", explode("reach").alias("chunk")).distinct()
        )
        # This filter lets the scan skip tables in which no line has an unclosed quote.
        candidates_df = lines_df.filter(col("table_name").isin(multiline_tables))
        with small_tasks(lines_df.sparkSession, 1 + line_count // LINES_PER_TASK):
            spans_df = _with_spans(
                candidates_df, headers_df, spanned_chunks_df, max_lines
            )
            merged_df = _merge_spanned_lines(
                materialize_packed(spans_df, ["is_long", "is_covered"])
            )
        chunked_df = lines_df.withColumn("chunk", _chunk_index(col("line_no")))
        unaffected_df = attach(chunked_df, spanned_chunks_df, _CHUNK_KEY, "left_anti")
        records_df = unaffected_df.select(*CSV_LINES.columns).union(merged_df)
    return records_df.filter(~is_header()).union(headers_df)


def _summarize_files(lines_df: DataFrame, max_lines: int) -> DataFrame:
    """Summarize each file as its header row plus a ``count`` of its other lines by ``reach``.

    ``reach`` lists the chunks that a line's unclosed quote can extend into, or is null if the line
    has no unclosed quote.
    """
    line_no = col("line_no")
    reachable_chunks = sequence(
        _chunk_index(line_no), _chunk_index(line_no + (max_lines - 1))
    )
    return lines_df.groupBy(
        "file_id",
        "table_name",
        when(is_header(), line_no).alias("line_no"),
        when(is_header(), col("line_text")).alias("line_text"),
        when(_opens_multiline_field(), reachable_chunks).alias("reach"),
    ).count()


def _merge_spanned_lines(spans_df: DataFrame) -> DataFrame:
    """Find the lines that actually start a record and concatenate each with the rest of its span.

    ``spans_df`` is partitioned by ``is_long`` and ``is_covered``, so each step reads only the
    partitions it needs.
    """
    is_covered = col("is_covered")
    is_long = col("is_long")

    def to_node(line_no: Column) -> Column:
        return struct("file_id", line_no.alias("line_no"))

    node = to_node(col("line_no"))
    next_node = to_node(col("last_line") + 1)
    known_starts_df = spans_df.filter(is_long & ~is_covered)
    covered_df = spans_df.filter(is_covered).withColumns(
        {"node": node, "next": next_node}
    )
    reachable_df = find_reachable_nodes(
        known_starts_df.select(next_node.alias("node")),
        covered_df.select("node", "next"),
    )
    starts_df = known_starts_df.unionByName(
        covered_df.join(reachable_df, "node", "left_semi").select(spans_df.columns)
    )
    line_to_record_df = starts_df.select(
        "file_id",
        col("line_no").alias("first_line"),
        explode(sequence("line_no", "last_line")).alias("line_no"),
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))["line_text"]
    merged_df = (
        spans_df.filter(is_long | is_covered)
        .join(line_to_record_df, ["file_id", "line_no"])
        .groupBy("file_id", "first_line", "table_name")
        .agg(array_join(sorted_lines, "\n").alias("line_text"))
    )
    single_line_df = spans_df.filter(~is_long & ~is_covered).select(*CSV_LINES.columns)
    return single_line_df.union(materialize_packed(merged_df))


def _with_spans(
    lines_df: DataFrame,
    headers_df: DataFrame,
    spanned_chunks_df: DataFrame,
    max_lines: int,
) -> DataFrame:
    """Add ``last_line``, ``is_long`` and ``is_covered`` to the lines of the spanned chunks.

    ``last_line`` is where a record starting at the line would end, ``is_long`` marks a multiline
    span, and ``is_covered`` marks a line inside an earlier span. Lines of other chunks are dropped.
    Each chunk is padded with the neighboring lines that its spans depend on.
    """
    line_no = col("line_no")
    text = col("line_text")
    header_commas_df = headers_df.select(
        "file_id", _count_commas(text).alias("header_commas")
    )
    continuation_text = concat(lit('"'), text)
    chunks = sequence(
        _chunk_index(line_no - 2 * max_lines), _chunk_index(line_no + max_lines)
    )
    padded_df = attach(
        lines_df.withColumn("chunk", explode(chunks)),
        spanned_chunks_df,
        _CHUNK_KEY,
        "left_semi",
    )
    line_stats_df = attach(
        padded_df, materialize(header_commas_df.distinct()), "file_id"
    ).withColumns(
        {
            "opens": _opens_multiline_field(),
            "closes": text.contains('"')
            & ~continuation_text.rlike(_ENDS_IN_QUOTES_PATTERN),
            "commas_if_first": _count_delimiters(text),
            "commas_if_later": when(
                text.contains('"'), _count_delimiters(continuation_text)
            ).otherwise(0),
        }
    )

    chunk_window = Window.partitionBy("file_id", "chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_window = chunk_window.orderBy("line_no")
    following_window = chunk_window.orderBy(desc("line_no"))
    closing_line = when(col("closes"), struct("line_no", "commas_after"))
    opens_quote = col("opens")
    max_last_line = line_no + (max_lines - 1)
    continuation_commas = when(~opens_quote, 0).when(
        col("closing.line_no") <= max_last_line,
        col("commas_after") - col("closing.commas_after"),
    )
    is_well_formed = col("commas_if_first") + continuation_commas == col(
        "header_commas"
    )
    truncated_last_line = least(
        col("closing.line_no"),
        F.min(when(is_well_formed, line_no)).over(following_window) - 1,
        coalesce(F.max("line_no").over(following_window), line_no),
        max_last_line,
    )
    last_line = when(~opens_quote, line_no).when(is_well_formed, col("closing.line_no"))
    return (
        line_stats_df.withColumn(
            "commas_after", zeroifnull(F.sum("commas_if_later").over(following_window))
        )
        .withColumn(
            "closing", last(closing_line, ignorenulls=True).over(following_window)
        )
        .withColumn("last_line", last_line.otherwise(truncated_last_line))
        .withColumn(
            "is_covered",
            zeroifnull(F.max("last_line").over(preceding_window)) >= line_no,
        )
        .filter(col("chunk") == _chunk_index(line_no))
        .withColumn("is_long", col("last_line") > line_no)
        .select(*CSV_LINES.columns, "last_line", "is_long", "is_covered")
    )


def _opens_multiline_field() -> Column:
    text = col("line_text")
    return ~is_header() & text.contains('"') & text.rlike(_ENDS_IN_QUOTES_PATTERN)


def _count_delimiters(text: Column) -> Column:
    """Count commas outside quotes. Malformed quoting yields a count too high for a valid record."""
    unquoted_text = regexp_replace(text, r'"[^"]*+(?:"|\z)', "")
    return (
        when(~text.contains('"'), _count_commas(text))
        .when(text.rlike(_PROPERLY_QUOTED_PATTERN), _count_commas(unquoted_text))
        .otherwise(col("header_commas") + 1)
    )


def _count_commas(text: Column) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(",")))


def _chunk_index(line_no: Column) -> Column:
    return call_function("div", greatest(line_no, lit(0)), lit(LINES_PER_CHUNK))
