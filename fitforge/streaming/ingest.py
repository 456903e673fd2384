"""Restartable ingestion of landed exercise and member files.

Each micro-batch keeps, among its rows, those whose key was never seen,
applies the keep-first rules in source order and appends them.  Earlier
output is read back from the stored tables (only partitions of earlier
batches), so the state survives restarts and lost executors with the
tables themselves.  Files are processed once: the stream's checkpoint
records which files were read. A micro-batch may take many files, as long as
they land in source order: the cost of a batch does not depend on their number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitforge.context import RunContext
from fitforge.operators.dedup import keep_first
from fitforge.operators.schema import select_as
from fitforge.plans import exercise_rules as ER
from fitforge.plans import member_rules as MR
from fitforge.plans.exercise_catalog import CATALOG_COLUMNS, ORDER, with_source_order
from fitforge.plans.member_profiles import PROFILE_COLUMNS, typed_rows
from fitforge.plans.member_profiles import with_source_order as member_order
from fitforge.sources.exercises import FEED_COLUMNS
from fitforge.streaming.common import read_all, read_before, run_available, write_epoch


def _without(df: DataFrame, prior: DataFrame | None, keys: list[str], null_equal: bool = False) -> DataFrame:
    if prior is None:
        return df
    p = prior.select(*keys).distinct()
    cond = [df[k].eqNullSafe(p[k]) if null_equal else df[k] == p[k] for k in keys]
    return df.join(p, cond, "left_anti")


def exercise_ingest_stream(spark: SparkSession, feed_dir: str, feed_schema, listing: DataFrame,
                           snapshots: DataFrame, table: str, checkpoint: str,
                           ctx: RunContext | None = None, files_per_batch: int = 1000):
    """Start ingesting exercise feed files into ``table`` (catalog rows) keyed by id.

    ``table/seen_ids`` holds every id that passed the id step (even when the
    name step then removed its row); ``table/catalog`` holds the kept rows.
    """
    ctx = ctx or RunContext()
    stream = (spark.readStream.schema(feed_schema).option("maxFilesPerTrigger", files_per_batch).option("recursiveFileLookup", True)
              .parquet(feed_dir))
    ids_path, cat_path = f"{table}/seen_ids", f"{table}/catalog"

    def ingest(batch: DataFrame, epoch: int) -> None:
        recs = with_source_order(select_as(batch, FEED_COLUMNS), listing)
        valid = ER.clean_texts(ER.validate(recs))
        fresh = _without(valid, read_before(spark, ids_path, epoch), ["id"])
        by_id = keep_first(fresh, ["id"], F.col(ORDER)).persist()
        try:
            write_epoch(by_id.select("id"), ids_path, epoch)
            named = _without(by_id, read_before(spark, cat_path, epoch), ["name"])
            by_name = keep_first(named, ["name"], F.col(ORDER))
            rows = ER.lineage(ER.enrich(by_name.drop(ORDER)), snapshots, ctx.processed_at)
            write_epoch(select_as(rows, CATALOG_COLUMNS), cat_path, epoch)
        finally:
            by_id.unpersist()

    return (stream.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def member_ingest_stream(spark: SparkSession, rows_dir: str, rows_schema, listing: DataFrame, table: str,
                         checkpoint: str, ctx: RunContext | None = None, files_per_batch: int = 1000):
    """Start ingesting member rows into ``table`` (profiles), appending unseen persons only."""
    ctx = ctx or RunContext()
    stream = (spark.readStream.schema(rows_schema).option("maxFilesPerTrigger", files_per_batch).option("recursiveFileLookup", True)
              .parquet(rows_dir))

    def ingest(batch: DataFrame, epoch: int) -> None:
        recs = member_order(typed_rows(batch), listing)
        valid = MR.recode_texts(MR.validate(recs))
        fresh = _without(valid, read_before(spark, table, epoch), list(MR.PERSON), null_equal=True)
        kept = keep_first(fresh, list(MR.PERSON), F.col(ORDER)).drop(ORDER)
        prof = MR.enrich(kept).withColumns({"data_source": F.lit(MR.DATA_SOURCE),
                                            "processed_at": F.lit(ctx.processed_at)})
        write_epoch(select_as(prof, PROFILE_COLUMNS), table, epoch)

    return (stream.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def run_exercise_ingest(spark, feed_dir, feed_schema, listing, snapshots, table, checkpoint, ctx=None) -> DataFrame:
    run_available(exercise_ingest_stream(spark, feed_dir, feed_schema, listing, snapshots, table, checkpoint, ctx))
    return read_all(spark, f"{table}/catalog")


def run_member_ingest(spark, rows_dir, rows_schema, listing, table, checkpoint, ctx=None) -> DataFrame:
    run_available(member_ingest_stream(spark, rows_dir, rows_schema, listing, table, checkpoint, ctx))
    return read_all(spark, table)
