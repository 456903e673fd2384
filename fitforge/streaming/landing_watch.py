"""Watch the landing listing and log each newly seen file once, classified."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fitforge.sources.landing import file_status, with_dataset
from fitforge.streaming.common import read_all, read_before, run_available, write_epoch

LISTING_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("file_path", T.StringType()),
    T.StructField("size_bytes", T.LongType()), T.StructField("modified_at", T.TimestampType()),
    T.StructField("listed_at", T.TimestampType()),
])


def watch_landing(spark: SparkSession, listing_dir: str, datasets: DataFrame, file_log: str,
                  checkpoint: str, files_per_batch: int = 1000):
    """Start the watch over listing files in ``listing_dir``; returns the query.

    The stream's state keeps each seen file id with its first listing, also when
    one micro-batch brings several.  A file that an earlier batch logged is left
    as it is; new ones are classified against the (small, fixed) dataset registry
    and appended to ``file_log``.
    """
    stream = (spark.readStream.schema(LISTING_SCHEMA).option("maxFilesPerTrigger", files_per_batch).option("recursiveFileLookup", True)
              .parquet(listing_dir))
    first = stream.groupBy("file_id").agg(F.min(F.struct("listed_at", "file_path")).alias("first"))

    def write(batch: DataFrame, epoch: int) -> None:
        logged = read_before(spark, file_log, epoch)
        new = batch.select("file_id", "first.*")
        new = (new if logged is None else new.join(logged.select("file_id"), "file_id", "left_anti")).persist()
        try:
            out = with_dataset(new, datasets).select(
                "file_id", "file_path", F.col("listed_at").alias("first_listed_at"),
                file_status(F.col("file_path"), F.col("dataset_id"), F.col("file_format")).alias("status"))
            write_epoch(out, file_log, epoch)
        finally:
            new.unpersist()

    return (first.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def run_landing_watch(spark: SparkSession, listing_dir: str, datasets: DataFrame, file_log: str,
                      checkpoint: str) -> DataFrame:
    """Process every listing file available now; return the file log."""
    run_available(watch_landing(spark, listing_dir, datasets, file_log, checkpoint))
    return read_all(spark, file_log)
