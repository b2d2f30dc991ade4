"""Schema helpers: column resolution, required columns, numeric selection, missing columns.

These read only ``df.columns`` / ``df.schema`` (metadata); no job runs.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def resolve_column(df: DataFrame, candidates: list[str], pattern: str | None = None) -> str | None:
    """First candidate present: exact name first, then case-insensitive, then a regex over names."""
    cols = df.columns
    for c in candidates:
        if c in cols:
            return c
    lower = {c.lower(): c for c in cols}
    for c in candidates:
        if c.lower() in lower:
            return lower[c.lower()]
    if pattern:
        rx = re.compile(pattern, re.IGNORECASE)
        for c in cols:
            if rx.search(c):
                return c
    return None


def require_columns(df: DataFrame, needed: list[str], what: str = "input") -> None:
    """Raise ``ValueError`` naming every missing column."""
    missing = [c for c in needed if c not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing columns: {', '.join(missing)}")


def numeric_columns(df: DataFrame, wanted: list[str]) -> list[str]:
    """The listed columns that exist and are numeric, in the listed order."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return [c for c in wanted if c in types and isinstance(types[c], NumericType)]


def add_missing_columns(df: DataFrame, columns: list[str], value=0.0) -> DataFrame:
    """Add each absent column as a constant (feature alignment for scoring)."""
    absent = {c: F.lit(value) for c in columns if c not in df.columns}
    return df.withColumns(absent) if absent else df
