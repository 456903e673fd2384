"""Keep-one deduplication with an explicit order.

Rows are grouped by the key and one row per group is kept with ``min_by`` /
``max_by`` over an explicit order key.  This is an aggregation, so Spark
reduces every group inside each map task before the shuffle: a key that
holds a third of the rows still sends one row per task, not a third of the
table to one task.  ``dropDuplicates`` is never used for keep-first because
it keeps an arbitrary row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _q(c: str) -> Column:
    return F.col(f"`{c}`")


def keep_one(df: DataFrame, keys: Sequence[str], order: Column, first: bool = True,
             columns: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct key (nulls form one group): least or greatest ``order``.

    ``columns`` restricts the kept columns (default: all).  Rows tying on the
    order key must be identical for the result to be deterministic; callers
    end the order key with a unique row identity.
    """
    cols = list(columns or df.columns)
    payload = F.struct(*[_q(c) for c in cols])
    pick = F.min_by if first else F.max_by
    return (df.groupBy(*[_q(k) for k in keys])
            .agg(pick(payload, order).alias("_kept"))
            .select(*[F.col("_kept").getField(c).alias(c) for c in cols]))


def keep_first(df: DataFrame, keys: Sequence[str], order: Column, **kw) -> DataFrame:
    """Keep the first row of each key in the given order."""
    return keep_one(df, keys, order, first=True, **kw)


def keep_last(df: DataFrame, keys: Sequence[str], order: Column, **kw) -> DataFrame:
    """Keep the last row of each key in the given order."""
    return keep_one(df, keys, order, first=False, **kw)


def distinct_records(df: DataFrame, identity: Sequence[str]) -> DataFrame:
    """Exact repeated rows counted once, for tables where rows equal in
    ``identity`` are promised to be copies of each other."""
    return df.dropDuplicates(list(identity))
