"""Consecutive row numbers in a total order, computed without a single-task window.

``row_number()`` over a window with no partition key moves every row into one
task.  Here a range-partitioned sort spreads the rows over the cluster; each
row's number is its place inside its sorted partition plus the rows of the
earlier partitions, taken from a table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitforge.session import ensure_checkpoint_dir


TOTAL_BLOCK = 10_000


def with_running_total(df: DataFrame, value: str, name: str, seq: str = "seq") -> DataFrame:
    """``df`` with the sum of ``value`` over all rows up to each one, by the gapless number ``seq``.

    Rows are summed in blocks; only one row per ``TOTAL_BLOCK`` rows meets in a single task.
    """
    blocked = df.withColumn("_block", F.floor(F.col(seq) / TOTAL_BLOCK))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocked.groupBy("_block").agg(F.sum(value).alias("_sum")).select(
        "_block", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    within = F.sum(value).over(Window.partitionBy("_block").orderBy(seq))
    return blocked.join(offsets, "_block").withColumn(name, within + F.col("_before")).drop("_block", "_before")


def with_sequence_index(df: DataFrame, order: Sequence[Column], name: str = "seq") -> DataFrame:
    """``df`` with ``name`` numbering its rows 0, 1, 2, ... in ``order``.

    ``order`` must be a total order (ties broken by a unique column), so the
    numbering is deterministic.  The sorted rows are checkpointed into the
    session's checkpoint folder before they are read twice, so both reads see
    one partitioning and a lost executor cannot renumber them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranked = (df.orderBy(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    per_part = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    # One row per partition: bounded by the partition count, so this window and
    # the broadcast below stay small at any data size.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    out = ranked.join(F.broadcast(offsets), "_part")
    return (out.withColumn(name, F.col("_mono") - F.col("_first") + F.col("_before"))
            .drop("_part", "_mono", "_first", "_before"))
