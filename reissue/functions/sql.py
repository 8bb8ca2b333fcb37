"""SQL string builders for schemas, stored views, and long lists that are slow to build with the Column API."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping


def literal(text: str | None) -> str:
    # An escaped brace keeps Spark from substituting ${variables} inside the text.
    return "NULL" if text is None else "'" + re.sub(r"([\\'{])", r"\\\1", text) + "'"


def string_array_sql(values: Iterable[str]) -> str:
    return f"array({', '.join(map(literal, values))})"


def build_key_predicate(keys: Iterable[Mapping[str, str | None]]) -> str:
    """Build a null-safe predicate matching any of ``keys``, in a form that supports Parquet predicate pushdown."""
    conditions = (
        " AND ".join(f"{name} <=> {literal(value)}" for name, value in key.items())
        for key in keys
    )
    return " OR ".join(f"({condition})" for condition in conditions) or "false"


def to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
