"""Publish fact tables in a custom layout, along with the master tables the dashboard needs."""

from __future__ import annotations

from collections.abc import Callable

from haulscope.schema import FACT_TABLES, SOURCE_TABLES
from haulscope.session import run_concurrently
from haulscope.sources.catalog import Source, has_table, read_table
from haulscope.sources.published import Manifest, Output

MASTER_TABLES = tuple(name for name in SOURCE_TABLES if name not in FACT_TABLES)


def publish_facts(
    output: Output, source: Source, stage_fact_table: Callable[[str], Manifest]
) -> None:
    """Overwrite the five fact tables and copy whichever of the four master tables exist.

    All tables are staged before any is committed, so a failure during staging leaves the previous
    versions intact.
    """
    spark = output.spark
    available_masters = [
        name for name in MASTER_TABLES if has_table(spark, source, name)
    ]
    table_names = [*FACT_TABLES, *([] if source == output.path else available_masters)]
    tables = {name: output.table(name) for name in table_names}

    def stage_table(name: str) -> Manifest:
        if name in FACT_TABLES:
            return stage_fact_table(name)
        return tables[name].draft(read_table(spark, source, name))

    for name, manifest in zip(
        table_names, run_concurrently(spark, stage_table, table_names)
    ):
        tables[name].commit(manifest)
