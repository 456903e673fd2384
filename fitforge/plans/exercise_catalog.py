"""The exercise catalog job and its stages.

Stages, each a lazy DataFrame over the landed feed:

validate -> clean texts -> normalize muscles -> score  (row-local)
keep first per id, then keep first per cleaned name    (two aggregations)
lineage from the file's envelope metadata               (keyed join)

Source order of a record is its file's ``modified_at``, ``file_path``, then
``file_id`` and ``pos``; files missing from the listing come last.  The
keep-first steps use the order explicitly, so the result does not depend
on partitioning.  Row-local scoring commutes with the dedup, so it runs
after it and the shuffles carry only the raw record.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fitforge.context import RunContext
from fitforge.functions.text import is_blank
from fitforge.operators.combine import alerted, checks_table, merge_single_rows
from fitforge.operators.dedup import keep_first, keep_last
from fitforge.operators.schema import select_as
from fitforge.plans import exercise_rules as R
from fitforge.session import work_dir
from fitforge.sources.exercises import FEED_COLUMNS
from fitforge.sources.landing import distinct_files, source_order
from fitforge.sources.tables import Tables

ENRICHED_COLUMNS = FEED_COLUMNS + [
    "all_muscles", "muscle_count", "exercise_type", "difficulty_score",
    "instruction_count", "complexity_score", "requires_equipment", "movement_type",
]
LINEAGE_COLUMNS = ["data_source", "scraped_at", "processed_at"]
CATALOG_COLUMNS = ENRICHED_COLUMNS + LINEAGE_COLUMNS
ORDER = "_order"


def with_source_order(feed: DataFrame, listing: DataFrame, listed_first: bool = True) -> DataFrame:
    """Attach the listing's path and time and the ``_order`` key to feed rows."""
    files = distinct_files(listing).select("file_id", F.col("file_path").alias("_path"),
                                           F.col("modified_at").alias("_mtime"))
    out = feed.join(files, "file_id", "left")
    order = source_order(listed_first)
    return (out.withColumnsRenamed({"_path": "file_path", "_mtime": "modified_at"})
            .withColumn("_pos", F.col("pos"))
            .withColumn(ORDER, order)
            .drop("file_path", "modified_at", "_pos"))


# Fields that no rule on the other columns reads.
FREE_FIELDS = ("images", "instructions", "primaryMuscles", "secondaryMuscles", "force", "mechanic")


@dataclass
class CatalogStages:
    """The intermediate DataFrames of one catalog build."""

    records: DataFrame      # feed rows with _order (repeats included)
    valid: DataFrame        # validated + cleaned rows with _order
    by_id: DataFrame        # first record per id
    by_name: DataFrame      # first of those per cleaned name
    catalog: DataFrame      # enriched + lineage, CATALOG_COLUMNS


def build_catalog(feed: DataFrame, listing: DataFrame, snapshots: DataFrame,
                  ctx: RunContext | None = None) -> CatalogStages:
    """Clean, enrich and deduplicate feed records into the catalog."""
    ctx = ctx or RunContext()
    records = with_source_order(select_as(feed, FEED_COLUMNS), listing)
    valid = R.clean_texts(R.validate(records))
    by_id = keep_first(valid, ["id"], F.col(ORDER))
    by_name = keep_first(by_id, ["name"], F.col(ORDER))
    enriched = R.enrich(by_name.drop(ORDER))
    catalog = R.lineage(enriched, snapshots, ctx.processed_at)
    return CatalogStages(records, valid, by_id, by_name, select_as(catalog, CATALOG_COLUMNS))


# ---------------------------------------------------------------- stages


def exercise_envelope_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed record with its file's listing entry and envelope metadata, raw."""
    t = Tables(spark, tables_dir)
    files = distinct_files(t.landed_files).select("file_id", "file_path", "modified_at")
    meta = t.exercise_snapshots.select(
        "file_id", *[F.col(f"metadata.{c}").alias(c) for c in ("source", "url", "total_exercises", "scraped_at")])
    out = select_as(t.exercise_feed, FEED_COLUMNS).join(files, "file_id", "left").join(meta, "file_id", "left")
    return select_as(out, FEED_COLUMNS + ["file_path", "modified_at", "source", "url",
                                          "total_exercises", "scraped_at"])


def validated(feed: DataFrame) -> DataFrame:
    return select_as(R.validate(select_as(feed, FEED_COLUMNS)), FEED_COLUMNS)


def exercise_validate(spark: SparkSession, tables_dir: str, counts: Observation | None = None) -> DataFrame:
    """Required-field, list-guard and allowed-value rules on every landed record.

    After the first run of the result, ``counts.get`` holds its ``rows_in`` and ``rows_kept``, without a second pass.
    """
    feed = select_as(Tables(spark, tables_dir).exercise_feed, FEED_COLUMNS)
    flagged = feed.withColumn("_ok", R.is_valid(feed)).observe(
        counts or Observation(), F.count(F.lit(1)).alias("rows_in"), F.count_if("_ok").alias("rows_kept"))
    return select_as(R.apply_defaults(flagged.where("_ok")), FEED_COLUMNS)


def exercise_text_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated records with trimmed, lower-cased free-text fields."""
    feed = Tables(spark, tables_dir).exercise_feed
    return select_as(R.clean_texts(validated(feed)), FEED_COLUMNS)


def muscle_group_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned records with normalized muscle lists and the combined muscle set."""
    feed = Tables(spark, tables_dir).exercise_feed
    out = R.normalize_muscles(R.clean_texts(validated(feed)))
    return select_as(out, FEED_COLUMNS + ["all_muscles", "muscle_count", "exercise_type"])


def enriched_records(feed: DataFrame) -> DataFrame:
    return select_as(R.enrich(R.clean_texts(validated(feed))), ENRICHED_COLUMNS)


def exercise_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed record validated, cleaned, normalized and scored; no dedup."""
    return enriched_records(Tables(spark, tables_dir).exercise_feed)


def exercise_strict_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched records whose id and name are non-empty after trimming."""
    out = exercise_enrich(spark, tables_dir)
    return out.where(~is_blank(F.col("id")) & ~is_blank(F.col("name")))


# ---------------------------------------------------------------- catalog


def _stages(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None,
            unused: Sequence[str] = ()) -> CatalogStages:
    """The catalog build; columns in ``unused`` are null there and never read.

    The dedup keeps a record as one struct, which Spark can't prune by itself.
    """
    t = Tables(spark, tables_dir)
    feed = t.exercise_feed
    feed = feed.withColumns({c: F.lit(None).cast(feed.schema[c].dataType) for c in unused})
    return build_catalog(feed, t.landed_files, t.exercise_snapshots, ctx)


def exercise_catalog_history(spark: SparkSession, tables_dir: str,
                             ctx: RunContext | None = None, unused: Sequence[str] = ()) -> DataFrame:
    """One catalog row per exercise id over every landed record.

    A caller that does not need some free fields of the feed (see ``FREE_FIELDS``) names them in ``unused``.
    """
    return _stages(spark, tables_dir, ctx, unused).catalog


def quarantine(stages: CatalogStages) -> DataFrame:
    """Records the catalog does not keep, with the rule that removed each.

    Survivor sets are matched on the record identity (file_id, pos), a key
    with no hot values, so no join is skewed by a popular id.
    """
    recs = stages.records.select("file_id", "pos", "id", "name")
    missing = (recs.where(F.col("id").isNull() | F.col("name").isNull())
               .dropDuplicates(["file_id", "pos"])
               .withColumn("reasons", F.filter(F.array(
                   F.when(F.col("id").isNull(), F.lit("missing_id")),
                   F.when(F.col("name").isNull(), F.lit("missing_name"))), lambda x: x.isNotNull())))
    ident = ["file_id", "pos"]
    valid = stages.records.where(F.col("id").isNotNull() & F.col("name").isNotNull()) \
        .select("file_id", "pos", "id", "name")
    dup_id = (valid.join(stages.by_id.select(*ident), ident, "left_anti")
              .dropDuplicates(ident).withColumn("reasons", F.array(F.lit("duplicate_id"))))
    raw_names = valid.dropDuplicates(ident)
    dup_name = (stages.by_id.select(*ident).join(stages.by_name.select(*ident), ident, "left_anti")
                .join(raw_names, ident).withColumn("reasons", F.array(F.lit("duplicate_name"))))
    cols = ["file_id", "pos", "id", "name", "reasons"]
    return missing.select(*cols).unionByName(dup_id.select(*cols)).unionByName(dup_name.select(*cols))


def exercise_quarantine(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Every landed record the catalog job does not keep, with its reasons.

    The rows are added to the Parquet table ``table``, which is returned; if none is given, to a new one in the session's work folder.
    """
    table = table or f"{work_dir(spark, 'exercise_quarantine')}/rows"
    quarantine(_stages(spark, tables_dir, unused=FREE_FIELDS)).write.mode("append").parquet(table)
    return spark.read.parquet(table)


def run_stats(stages: CatalogStages, n_fields: int = len(R.TEXT_FIELDS)) -> DataFrame:
    """total, valid, invalid, duplicates_removed, fields_cleaned in one row."""
    recs = (stages.records.select("file_id", "pos", (F.col("id").isNotNull() & F.col("name").isNotNull())
                                  .alias("_ok")).dropDuplicates(["file_id", "pos"])
            .agg(F.count(F.lit(1)).alias("total"), F.count_if("_ok").alias("valid")))
    kept = stages.catalog.agg(F.count(F.lit(1)).alias("_kept"))
    one = merge_single_rows(recs, kept)
    return one.select(
        F.col("total").cast("bigint").alias("total"), F.col("valid").cast("bigint").alias("valid"),
        (F.col("total") - F.col("valid")).cast("bigint").alias("invalid"),
        (F.col("valid") - F.col("_kept")).cast("bigint").alias("duplicates_removed"),
        F.lit(n_fields).cast("int").alias("fields_cleaned"))


def exercise_run_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run statistics of the catalog job over all landed records."""
    return run_stats(_stages(spark, tables_dir, unused=FREE_FIELDS))


CHECKS = [
    ("empty_required", "empty_required"), ("level_allowed", "level_allowed"),
    ("category_allowed", "category_allowed"), ("duplicate_id", "duplicate_id"),
    ("duplicate_name", "duplicate_name"), ("lineage_present", "lineage_present"),
    ("stats_consistent", "stats_consistent"),
]


def quality_checks(catalog: DataFrame, stats: DataFrame) -> DataFrame:
    """Post-run checks of a catalog: one (check, failures, passed) row each."""
    c = catalog
    summary = c.agg(
        F.count_if(is_blank(F.col("id")) | is_blank(F.col("name"))).alias("empty_required"),
        F.count_if(~F.coalesce(F.col("level").isin(list(R.LEVELS)), F.lit(False))).alias("level_allowed"),
        F.count_if(~F.coalesce(F.col("category").isin(list(R.CATEGORIES)), F.lit(False))).alias("category_allowed"),
        (F.count(F.lit(1)) - F.count_distinct("id")).alias("duplicate_id"),
        (F.count(F.lit(1)) - F.count_distinct("name")).alias("duplicate_name"),
        F.count_if(F.col("data_source").isNull() | F.col("scraped_at").isNull()
                   | F.col("processed_at").isNull()).alias("lineage_present"),
        F.count(F.lit(1)).alias("_rows"))
    both = merge_single_rows(summary, stats.select("total", "valid", "invalid", "duplicates_removed"))
    both = both.withColumn("stats_consistent", F.when(
        (F.col("total") != F.col("valid") + F.col("invalid"))
        | (F.col("_rows") != F.col("valid") - F.col("duplicates_removed")), 1).otherwise(0))
    return checks_table(both, CHECKS)


def catalog_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documented post-run checks on the full catalog."""
    st = _stages(spark, tables_dir, unused=FREE_FIELDS)
    return alerted(quality_checks(st.catalog, run_stats(st)))


def exercise_most_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One enriched row per id: the most complete record, latest in source order on ties."""
    t = Tables(spark, tables_dir)
    recs = with_source_order(select_as(t.exercise_feed, FEED_COLUMNS), t.landed_files, listed_first=False)
    recs = recs.withColumn("_complete", R.completeness(recs))
    valid = R.clean_texts(R.validate(recs))
    kept = keep_last(valid, ["id"], F.struct(F.col("_complete"), F.col(ORDER)))
    return select_as(R.enrich(kept.drop("_complete", ORDER)), ENRICHED_COLUMNS)
