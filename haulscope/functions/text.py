"""String parsing and comparison. Normalization only affects ASCII letters and plain spaces."""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    translate,
    trim,
    try_element_at,
)


def ascii_lower(text: Column | str) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def ascii_upper(text: Column | str) -> Column:
    return translate(text, ascii_lowercase, ascii_uppercase)


def normalize_text(text: Column | str) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters."""
    return ascii_lower(trim(text))


def strict_cast(
    text: str, pattern: str, data_type: str, value: str | None = None
) -> str:
    """Build SQL that casts ``value`` (default: ``text``) only if ``text`` fully matches ``pattern``.

    A plain cast is too lenient: it would parse ``2024`` and ``2024-01-05 tbc`` as dates.
    """
    cast_sql = f"try_cast({value or text} AS {data_type})"
    return rf"CASE WHEN {text} RLIKE r'^{pattern}\z' THEN {cast_sql} END"


def map_values(
    text: Column, mapping: Mapping[str, object], default: object = None
) -> Column:
    """Look up the text by exact match in a small static mapping, falling back to ``default``."""
    map_col = create_map(*(lit(item) for entry in mapping.items() for item in entry))
    return coalesce(try_element_at(map_col, text), lit(default))


def canonicalize(text: Column | str, allowed_values: tuple[str, ...]) -> Column:
    """Return the matching allowed value, ignoring case and surrounding spaces; null if none."""
    return map_values(
        normalize_text(text), {value.lower(): value for value in allowed_values}
    )
