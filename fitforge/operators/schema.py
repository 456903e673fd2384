"""Schema alignment steps decided while the plan is built (no job runs)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ensure_columns(df: DataFrame, required: dict[str, T.DataType]) -> DataFrame:
    """Add each required column that is missing as a typed null column."""
    missing = {c: F.lit(None).cast(t) for c, t in required.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df


def normalize_column_names(df: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """Lower-case column names and turn spaces into '_'; then apply aliases."""
    aliases = aliases or {}
    names = []
    for c in df.columns:
        n = c.lower().replace(" ", "_")
        names.append(aliases.get(n, n))
    return df.toDF(*names)


def present(df: DataFrame, *cols: str) -> bool:
    """True when every named column exists (rules apply only then)."""
    return all(c in df.columns for c in cols)


def select_as(df: DataFrame, columns: list[str]) -> DataFrame:
    """Project the named columns in the given order (names may hold odd characters)."""
    return df.select(*[F.col(f"`{c}`") for c in columns])
