"""Running daily totals of validated member sessions per workout type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitforge.plans import member_rules as R
from fitforge.plans.member_profiles import IDENT, typed_rows
from fitforge.sinks.tables import KeyedTable
from fitforge.sources.landing import distinct_files
from fitforge.streaming.common import run_available

KEYS = ["day", "workout_type"]


def daily_totals_stream(spark: SparkSession, rows_dir: str, rows_schema, listing: DataFrame,
                        result_path: str, checkpoint: str, files_per_batch: int = 100):
    """Start the stream; each micro-batch rewrites only the parts of the stored table that hold its days.

    A row is known by its landed file and line, so a file may arrive in parts, again, or late: every row counts
    once. The rows seen and the running totals are the stream's checkpointed state. A micro-batch hands over
    whole totals, so repeating one after a failure changes nothing.
    """
    stream = (spark.readStream.schema(rows_schema).option("maxFilesPerTrigger", files_per_batch)
              .option("recursiveFileLookup", True).parquet(rows_dir))
    rows = R.recode_texts(R.validate(typed_rows(stream))).dropDuplicates(IDENT)
    files = distinct_files(listing).select("file_id", "modified_at")
    totals = rows.join(files, "file_id").withColumn("day", F.to_date("modified_at")).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("calories_burned").alias("calories_burned"),
        F.avg("session_duration_hours").alias("avg_session_hours"))
    table = KeyedTable(spark, result_path, KEYS, parts=8)

    def merge(changed: DataFrame, epoch: int) -> None:
        changed = changed.withColumn("epoch", F.lit(epoch)).persist()
        try:
            if not changed.isEmpty():
                table.merge(changed, F.col("epoch"), spark.createDataFrame([], "file_id bigint"))
        finally:
            changed.unpersist()

    return (totals.writeStream.outputMode("update").foreachBatch(merge)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def run_daily_totals(spark: SparkSession, rows_dir: str, rows_schema, listing: DataFrame,
                     result_path: str, checkpoint: str) -> DataFrame:
    run_available(daily_totals_stream(spark, rows_dir, rows_schema, listing, result_path, checkpoint))
    stored = KeyedTable(spark, result_path, KEYS).current()
    if stored is None:  # no valid row has landed yet
        return spark.createDataFrame([], "day date, workout_type string, sessions long, calories_burned double, avg_session_hours double")
    return stored.select("day", "workout_type", F.col("sessions").cast("bigint"), "calories_burned", "avg_session_hours")
