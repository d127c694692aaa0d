"""Pure-Python, character-by-character reference CSV loader used to verify the Spark jobs."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

from pyspark.sql.types import DecimalType

from haulscope.schema import (
    BIGINT,
    DATE,
    BOOLEAN,
    INT,
    SOURCE_TABLES,
    TIMESTAMP_NTZ,
    Field,
)

LOAD_TIME_PLACEHOLDER = "at load time"
DEFAULTS = {
    "is_active": True,
    "created_at": LOAD_TIME_PLACEHOLDER,
    "account_status": "active",
    "order_status": "processing",
    "shipment_status": "in_transit",
    "quantity": 1,
}


class RowRejectedError(Exception):
    pass


@dataclass
class LoadResult:
    tables: dict[str, dict] = field(
        default_factory=lambda: {name: {} for name in SOURCE_TABLES}
    )
    rejected: list[dict] = field(default_factory=list)

    def rows(self, table_name: str) -> list[dict]:
        return list(self.tables[table_name].values())


def run_reference_load(csv_lines: list[dict]) -> LoadResult:
    lines = {(line["file_id"], line["line_no"]): line for line in csv_lines}
    result = LoadResult()
    for (file_id, line_no), line in sorted(lines.items()):
        table_name = line["table_name"]
        if line_no == 1 or table_name not in SOURCE_TABLES:
            continue
        header = lines.get((file_id, 1), {"table_name": None})
        try:
            if header["table_name"] != table_name:
                raise RowRejectedError("bad_header")
            row = _parse_row(
                SOURCE_TABLES[table_name].fields, header["line_text"], line["line_text"]
            )
            if (
                result.tables[table_name].setdefault(
                    row[SOURCE_TABLES[table_name].key], row
                )
                is not row
            ):
                raise RowRejectedError("duplicate_key")
        except RowRejectedError as error:
            result.rejected.append({**line, "reason": error.args[0]})
    return result


def _parse_row(columns: tuple[Field, ...], header: str, line: str) -> dict:
    columns_by_name = {
        column.name.replace("_", "").encode(): column for column in columns
    }
    header_names = [
        name.strip(' "').replace("_", "").encode().lower() for name in header.split(",")
    ]
    header_columns = [columns_by_name.get(name) for name in header_names]
    if None in header_columns or len(set(header_columns)) < len(header_columns):
        raise RowRejectedError("bad_header")
    raw_values = _split_fields(line)
    if len(raw_values) != len(header_columns):
        raise RowRejectedError("bad_shape")
    row = {column.name: DEFAULTS.get(column.name) for column in columns}
    try:
        row |= {
            c.name: None if text is None else _parse_value(c, text)
            for c, text in zip(header_columns, raw_values)
        }
    except (ValueError, KeyError):
        raise RowRejectedError("bad_value") from None
    if any(
        column.limit and len(row[column.name] or "") > column.limit
        for column in columns
    ):
        raise RowRejectedError("too_long")
    if any(column.required and row[column.name] is None for column in columns):
        raise RowRejectedError("missing_required")
    return row


def _split_fields(line: str) -> list[str | None]:
    fields, buffer, state = [], "", "start"
    for char in line + ",":
        if char == "," and state != "quoted":
            fields.append(None if state == "start" else buffer)
            buffer, state = "", "start"
        elif char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif char == '"' and state == "closed":
            buffer, state = buffer + '"', "quoted"
        elif char == '"' or state == "closed":
            raise RowRejectedError("bad_shape")
        else:
            buffer = buffer + char
            state = "plain" if state == "start" else state
    if state != "start":
        raise RowRejectedError("bad_shape")
    return fields


def _parse_value(column: Field, text: str):
    if column.type in (INT, BIGINT):
        limit = 2**31 if column.type == INT else 2**63
        number = int(_parse_number(text.removesuffix(".0"), decimals=False))
        return _require(-limit <= number < limit, number)
    if isinstance(column.type, DecimalType):
        exact_value = _parse_number(text, decimals=True)
        cents = int(abs(exact_value) * 100 + Fraction(1, 2)) * (
            -1 if exact_value < 0 else 1
        )
        return _require(
            abs(cents) < 10**column.type.precision, Decimal(cents).scaleb(-2)
        )
    if column.type in (DATE, TIMESTAMP_NTZ):
        python_type, expected_length = (
            (date, 10) if column.type == DATE else (datetime, 19)
        )
        parsed = python_type.fromisoformat(text)
        return _require(str(parsed) == text and len(text) == expected_length, parsed)
    return (
        {"true": True, "false": False}[text.lower()] if column.type == BOOLEAN else text
    )


def _parse_number(text: str, decimals: bool) -> Fraction:
    parts = text.removeprefix("-").split(".", maxsplit=int(decimals))
    return Fraction(
        _require(all(part.isascii() and part.isdigit() for part in parts), text)
    )


def _require(condition: bool, value):
    if not condition:
        raise ValueError(value)
    return value
