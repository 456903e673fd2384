"""Combining one-row summaries without a cross join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_single_rows(*frames: DataFrame) -> DataFrame:
    """Merge one-row frames with disjoint columns into one row.

    The frames are stacked (union by name, missing columns null) and each
    column keeps its only non-null value, so no join is planned.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    cols = [c for f in frames for c in f.columns]
    return stacked.agg(*[F.max(F.col(f"`{c}`")).alias(c) for c in cols])


def checks_table(summary: DataFrame, checks: list[tuple[str, str]]) -> DataFrame:
    """Turn a one-row frame of failure counts into (check, failures, passed) rows.

    ``checks`` lists (check name, column of the summary holding its failures).
    """
    args = ", ".join(f"'{name}', CAST(`{col}` AS BIGINT)" for name, col in checks)
    rows = summary.selectExpr(f"stack({len(checks)}, {args}) AS (check, failures)")
    return rows.withColumn("passed", F.col("failures") == F.lit(0))


class QualityCheckError(RuntimeError):
    """Raised when a post-run quality check fails."""


def alerted(checks: DataFrame) -> DataFrame:
    """The check table, worked out once, with a warning that names the checks that fail."""
    rows = checks.collect()  # one row per check
    table = checks.sparkSession.createDataFrame(rows, checks.schema)
    enforce_checks(table, on_failure="warn")
    return table


def enforce_checks(checks: DataFrame, on_failure: str = "raise") -> list[str]:
    """Return the failing check names; raise or warn when there are any.

    Reads only the tiny check table on the driver.
    """
    failed = [r["check"] for r in checks.where(~F.col("passed")).select("check").collect()]
    if failed:
        msg = "quality checks failed: " + ", ".join(sorted(failed))
        if on_failure == "raise":
            raise QualityCheckError(msg)
        import warnings
        warnings.warn(msg)
    return failed
