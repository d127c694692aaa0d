"""Enforce primary key, not-null and maximum length constraints on write.

Parquet does not enforce constraints, so violations are counted while the new files are written,
and the files are committed only if there are none.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, count_if, length, when

from haulscope.functions.logistics import is_true
from haulscope.schema import TableSchema
from haulscope.sources.files import StoragePath
from haulscope.sources.published import Manifest, Table

# Rule types. A rule is named ``<type>:<column>``, for example ``required:shipment_date``.
REQUIRED = "required"
MAX_LENGTH = "max_length"
UNIQUE = "unique"


class IntegrityError(ValueError):
    """Raised when a write is rejected. ``violations`` maps each violated rule to its row count."""

    def __init__(self, table_name: str, violations: Mapping[str, int]):
        self.violations = dict(violations)
        summary = ", ".join(
            f"{rule} ({count} rows)" for rule, count in violations.items()
        )
        super().__init__(f"The write to {table_name} is refused. It breaks {summary}.")


def build_violation_conditions(schema: TableSchema) -> dict[str, Column]:
    """Map each row-level rule to a condition that is true for the rows that violate it."""
    required_cols = [field.name for field in schema.fields if field.required]
    max_lengths = {field.name: field.limit for field in schema.fields if field.limit}
    return {f"{REQUIRED}:{name}": col(name).isNull() for name in required_cols} | {
        f"{MAX_LENGTH}:{name}": is_true(length(name) > limit)
        for name, limit in max_lengths.items()
    }


def broken_rules(rules: Mapping[str, Column]) -> Column:
    """Return an array column with the names of the rules that each row violates."""
    return array_compact(
        array(*(when(is_violated, name) for name, is_violated in rules.items()))
    )


class RowRuleValidator:
    """Counts row-level rule violations while ``rows`` is written, without an extra scan."""

    def __init__(self, rows: DataFrame, schema: TableSchema):
        self._counts = Observation()
        metrics = (
            count_if(is_violated).alias(name)
            for name, is_violated in build_violation_conditions(schema).items()
        )
        self.rows = rows.observe(self._counts, *metrics)

    def violations(self) -> dict[str, int]:
        """Return violation counts by rule. Call after the write; task retries may inflate them."""
        return {rule: count for rule, count in self._counts.get.items() if count}


def validate_and_replace(
    table: Table, rows: DataFrame, schema: TableSchema, has_unique_keys: bool = False
) -> DataFrame:
    """Overwrite the table with ``rows``, or raise :class:`IntegrityError` and leave it unchanged.

    Row-level metrics cannot detect duplicate keys, so the key column is read back from the new
    files. Set ``has_unique_keys`` to skip this check if the caller's plan guarantees uniqueness.
    """
    table.commit(
        _write_validated_draft(
            table, rows, schema, None if has_unique_keys else lambda keys_df: keys_df
        )
    )
    return table.read().select(*rows.columns)


def validate_and_append(table: Table, rows: DataFrame, schema: TableSchema) -> None:
    """Append ``rows`` to the table, or raise :class:`IntegrityError` and leave it unchanged.

    Only the new rows are written. Only the key column of the existing rows is read, filtered to the
    range of the new keys, so appending new IDs lets the scan skip most of the table.
    """
    existing_keys_df = table.read().select(schema.key)

    def with_conflicting_keys(keys_df: DataFrame) -> DataFrame:
        key_range = keys_df.agg(F.min(schema.key), F.max(schema.key)).first()
        return keys_df.union(
            existing_keys_df.filter(col(schema.key).between(*key_range)).intersect(
                keys_df
            )
        )

    table.append(
        replace(
            _write_validated_draft(table, rows, schema, with_conflicting_keys),
            notes=table.notes,
        )
    )


def _write_validated_draft(
    table: Table,
    rows: DataFrame,
    schema: TableSchema,
    get_keys_to_check: Callable[[DataFrame], DataFrame] | None,
) -> Manifest:
    """Write and validate an uncommitted draft, and return its manifest.

    ``get_keys_to_check`` maps the written keys to all the keys that must be checked for duplicates.
    """
    validator = RowRuleValidator(table.dealt(rows), schema)
    draft = table.draft(validator.rows)
    # A draft's files are all under one new folder; an empty partitioned draft lists no folders.
    folders = {
        f"{table.path}/{name.partition('/')[0]}" for name in draft.folders.values()
    }
    violations = validator.violations()
    if folders and get_keys_to_check:
        keys_df = (
            table.spark.read.schema(rows.schema)
            .parquet(*folders)
            .select(schema.key)
            .dropna()
        )
        duplicates_df = (
            get_keys_to_check(keys_df).groupBy(schema.key).count().filter("count > 1")
        )
        if duplicate_count := duplicates_df.agg(F.sum("count")).first()[0]:
            violations[f"{UNIQUE}:{schema.key}"] = duplicate_count
    if violations:
        for folder in folders:
            StoragePath(table.spark, folder).remove()
        raise IntegrityError(schema.name, violations)
    return draft
