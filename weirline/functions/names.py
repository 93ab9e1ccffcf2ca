"""Safe handling of SQL identifiers and string literals from settings or source schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Quote ``name`` as a single SQL identifier, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str | Column) -> Column:
    """Return the top-level column with this exact name. A Column is returned unchanged."""
    return F.expr(quote(name)) if isinstance(name, str) else name


def unique_column_name(candidate: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def text_literal(text: str) -> str:
    """Return ``text`` as a SQL constant, hex-encoded to avoid escaping and variable substitution."""
    return f"string(X'{text.encode().hex()}')"
