"""Incrementally ingest shipment CSV files as their lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from haulscope.operators.joins import attach
from haulscope.operators.latest import first_per_key
from haulscope.schema import CSV_LINES, SHIPMENTS, STRING
from haulscope.sources.catalog import Source
from haulscope.sources.csv_records import (
    LINE_ORDER,
    REJECT_COLUMNS,
    validate_lines,
    parse_file_layouts,
    select_valid_rows,
    split_lines,
)
from haulscope.sources.published import Output
from haulscope.sources.scratch import materialize
from haulscope.streaming.blocks import TouchedBlocks
from haulscope.streaming.runner import StreamJob

LOADED = "landed_shipments"
QUARANTINE = "landed_rejected_lines"
LAYOUTS = "landed_file_layouts"
FILES_PER_BLOCK = 64


def stream_csv_shipments(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Load one row per shipment into ``landed_shipments``; rejects go to ``landed_rejected_lines``.

    After each micro-batch, both tables match a batch load of all lines received so far. A row from
    an earlier file replaces an already loaded duplicate, which is then quarantined. Lines that
    arrive before their header are quarantined and reprocessed once it arrives.
    """
    job = StreamJob(spark, "csv_shipments", output_dir, every)
    lines = job.read(source, "csv_lines").filter(col("table_name") == SHIPMENTS.name)
    job.for_each_batch(lines, _load_batch)
    return job.result(LOADED, SHIPMENTS.struct)


def _load_batch(lines: DataFrame, output: Output) -> None:
    file_ids = materialize(lines.select("file_id").distinct())
    if file_ids.isEmpty():
        return
    layout_blocks = TouchedBlocks(output.table(LAYOUTS), file_ids, FILES_PER_BLOCK)
    new_layouts = materialize(parse_file_layouts(lines, [SHIPMENTS]))
    layout_blocks.upsert(new_layouts, new_layouts.select("file_id"))

    quarantine = TouchedBlocks(output.table(QUARANTINE), file_ids, FILES_PER_BLOCK)
    pending_lines = quarantine.read(CSV_LINES.struct.add("reason", STRING)).filter(
        "reason = 'bad_header'"
    )
    retry_lines = attach(pending_lines, new_layouts, "file_id", "left_semi")
    lines = lines.unionByName(retry_lines.select(*CSV_LINES.columns))

    split_df = split_lines(lines, layout_blocks.read(new_layouts.schema), [SHIPMENTS])
    validated_df = materialize(validate_lines(split_df, [SHIPMENTS]))
    incoming_df = select_valid_rows(validated_df, SHIPMENTS)
    keys_df = incoming_df.select(SHIPMENTS.key)
    loaded_blocks = TouchedBlocks(output.table(LOADED), keys_df)
    existing_df = loaded_blocks.read(incoming_df.schema)
    matched_df = materialize(
        existing_df.join(keys_df.distinct(), SHIPMENTS.key, "left_semi")
    )
    deduplicated_df = first_per_key(
        incoming_df.unionByName(matched_df), [SHIPMENTS.key], LINE_ORDER
    )
    deduplicated_df = materialize(deduplicated_df)

    # A replaced row is quarantined under its original file ID, which came in an earlier batch.
    processed_df = validated_df.select(*REJECT_COLUMNS).union(
        matched_df.select(*REJECT_COLUMNS)
    )
    rejected_df = processed_df.join(deduplicated_df, LINE_ORDER, "left_anti").fillna(
        {"reason": "duplicate_key"}
    )
    quarantine = TouchedBlocks(
        output.table(QUARANTINE), processed_df.select("file_id"), FILES_PER_BLOCK
    )
    quarantine.upsert(rejected_df.distinct(), processed_df.select(*LINE_ORDER))
    loaded_blocks.upsert(deduplicated_df, keys_df)
