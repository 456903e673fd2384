"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitforge.sinks.tables import try_read

EPOCH = "_epoch"


def write_epoch(df: DataFrame, path: str, epoch: int) -> None:
    """Write ``df`` as partition ``_epoch=<epoch>``, replacing only that partition."""
    (df.withColumn(EPOCH, F.lit(epoch).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(EPOCH).parquet(path))


def read_before(spark: SparkSession, path: str, epoch: int) -> DataFrame | None:
    """Rows written by micro-batches before ``epoch`` (None when nothing is stored)."""
    df = try_read(spark, path)
    return None if df is None else df.where(F.col(EPOCH) < F.lit(epoch))


def read_all(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop(EPOCH)


def run_available(query) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
