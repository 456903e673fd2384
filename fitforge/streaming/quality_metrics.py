"""Live quality figures: per landing day and source, how many arriving records break each rule.

Exercise records and member rows are two streams that feed one stateful aggregation. A record is known by its file and its
place there, so files may arrive in parts, late or twice, and every record still counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitforge.plans import exercise_rules as ER
from fitforge.plans import member_rules as MR
from fitforge.plans.member_profiles import typed_rows
from fitforge.session import work_dir
from fitforge.sources.landing import distinct_files
from fitforge.sources.tables import Tables
from fitforge.streaming.common import EPOCH, run_available, write_epoch

KEYS = ["day", "source", "rule"]


def _marked(rows: DataFrame, source: str, place: str, rules: dict[str, Column]) -> DataFrame:
    """(source, file_id, place, failed): ``failed`` has an entry per rule."""
    failed = F.array(*[F.struct(F.lit(name).alias("rule"), broken.alias("broken")) for name, broken in rules.items()])
    return rows.select(F.lit(source).alias("source"), "file_id", F.col(place).alias("place"), failed.alias("failed"))


def exercise_failures(feed: DataFrame) -> DataFrame:
    """Exercise records against the required fields and the allowed values, as they arrived."""
    unlike = lambda column, allowed: ~F.coalesce(F.col(column).isin(list(allowed)), F.lit(False))
    return _marked(feed, "exercises", "pos", {
        "missing_id": F.col("id").isNull(),
        "missing_name": F.col("name").isNull(),
        "level_replaced": unlike("level", ER.LEVELS),
        "category_replaced": unlike("category", ER.CATEGORIES),
    })


def member_failures(rows: DataFrame) -> DataFrame:
    """Member rows against the range rules; a missing measure fails its rule."""
    return _marked(typed_rows(rows), "members", "line_no", {name: ~MR.rule_passes(column, low, high) for column, low, high, name in MR.RANGE_RULES})


def daily_failures(marked: DataFrame, listing: DataFrame) -> DataFrame:
    """(day, source, rule, records, failures) of marked records, each counted once; works on tables and on streams.

    Day is the UTC date on which the record's file was modified, null for files that no listing names.
    """
    files = distinct_files(listing).select("file_id", F.to_date(F.to_utc_timestamp("modified_at", F.current_timezone())).alias("day"))
    once = marked.dropDuplicates(["source", "file_id", "place"]).join(files, "file_id", "left")
    rules = once.select("day", "source", F.explode("failed").alias("f")).select("day", "source", "f.rule", "f.broken")
    return rules.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("records"), F.count_if("broken").alias("failures"))


def quality_stream(spark: SparkSession, feed_dir: str, feed_schema, rows_dir: str, rows_schema, listing: DataFrame, table: str, checkpoint: str, files_per_batch: int = 100):
    """Start the stream. Each micro-batch adds the new totals of the groups it changed to ``table``, as a partition of its own.

    Nothing written before is written again, and repeating a batch after a failure replaces its own partition only.
    """
    source = lambda schema, path: (
        spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).option("recursiveFileLookup", True).parquet(path)
    )
    marked = exercise_failures(source(feed_schema, feed_dir)).unionByName(member_failures(source(rows_schema, rows_dir)))
    totals = daily_failures(marked, listing)
    return (
        totals.writeStream.outputMode("update")
        .foreachBatch(lambda changed, epoch: write_epoch(changed, table, epoch))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_metrics(spark: SparkSession, table: str) -> DataFrame:
    """The latest totals of every day, source and rule."""
    newest = F.max_by(F.struct("records", "failures"), EPOCH).alias("t")
    return spark.read.parquet(table).groupBy(*KEYS).agg(newest).select(*KEYS, "t.*")


def quality_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed exercise and member tables and return the metrics table."""
    t, base = Tables(spark, tables_dir), work_dir(spark, "quality_metrics")
    path = lambda name: f"{tables_dir.rstrip('/')}/{name}.parquet"
    run_available(quality_stream(
        spark, path("exercise_feed"), t.exercise_feed.schema, path("member_rows"), t.member_rows.schema,
        t.landed_files, f"{base}/metrics", f"{base}/checkpoint",
    ))
    return current_metrics(spark, f"{base}/metrics")
