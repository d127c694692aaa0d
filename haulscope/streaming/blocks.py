"""Partition large tables into blocks of consecutive IDs, so batches process only affected blocks.

New rows usually have IDs that are close together. A late or unknown ID adds just one block to the
batch, rather than the entire ID range in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from haulscope.operators.summaries import create_empty_df
from haulscope.sources.published import Table

IDS_PER_BLOCK_CONFIG_KEY = "spark.haulscope.idsPerBlock"
IDS_PER_BLOCK = 16_384
# Block numbers are taken modulo this value, which caps the partition count even for sparse IDs.
MAX_BLOCKS = 4096


class TouchedBlocks:
    """The table partitions that contain a batch's IDs.

    ``ids_df`` has a single column, the table's partition key. The block width is fixed by the first
    write: ``width`` if given, otherwise the ``spark.haulscope.idsPerBlock`` setting.
    """

    def __init__(self, table: Table, ids_df: DataFrame, width: int | None = None):
        (id_column,) = ids_df.columns
        configured_width = width or int(
            table.spark.conf.get(IDS_PER_BLOCK_CONFIG_KEY, str(IDS_PER_BLOCK))
        )
        self._table = table
        self._width = table.notes.get("ids_per_block", configured_width)
        self._block = expr(f"pmod({id_column} div {self._width}, {MAX_BLOCKS})")
        self._numbers = [
            number for (number,) in ids_df.select(self._block).distinct().collect()
        ]

    def read(self, schema: StructType | str) -> DataFrame:
        """Read these blocks. Before the first write, return an empty DataFrame with ``schema``."""
        table = self._table
        return (
            table.read(self._numbers)
            if table.exists()
            else create_empty_df(table.spark, schema)
        )

    def replace(self, rows: DataFrame, **notes) -> None:
        """Overwrite these blocks with ``rows``, whose IDs must all fall within them."""
        notes["ids_per_block"] = self._width
        self._table.replace_partitions(rows, self._block, self._numbers, **notes)

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` as new files, leaving existing files unchanged."""
        self._table.append_partitions(rows, self._block, ids_per_block=self._width)

    def upsert(self, rows: DataFrame, keys_df: DataFrame, **notes) -> None:
        """Delete existing rows that match ``keys_df`` on its columns, then insert ``rows``."""
        retained_df = self.read(rows.schema).join(
            keys_df.distinct(), keys_df.columns, "left_anti"
        )
        self.replace(rows.unionByName(retained_df), **notes)
