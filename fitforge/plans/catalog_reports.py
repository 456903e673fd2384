"""Reports over the exercise catalog and the raw exercise feed.

All are aggregations with map-side partial aggregation; none gathers a
table into one task.  Inputs are the catalog (one row per id) or the raw
feed, as each report states.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitforge.context import RunContext
from fitforge.functions.text import clean_text, row_digest
from fitforge.functions.timestamps import parse_scrape_time, scrape_time_format
from fitforge.operators.combine import merge_single_rows
from fitforge.operators.ordering import with_sequence_index
from fitforge.operators.schema import select_as
from fitforge.plans import exercise_rules as R
from fitforge.plans.exercise_catalog import (
    exercise_catalog_history, exercise_text_clean,
)
from fitforge.session import work_dir
from fitforge.sinks.files import write_snapshot
from fitforge.sources.exercises import FEED_COLUMNS, RECORD_COLUMNS
from fitforge.sources.landing import distinct_files
from fitforge.sources.tables import Tables


def catalog_level_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog mix per (level, category): count, mean complexity, equipment share."""
    cat = exercise_catalog_history(spark, tables_dir, unused=("images",))
    return cat.groupBy("level", "category").agg(
        F.count(F.lit(1)).alias("exercises"),
        F.avg("complexity_score").alias("avg_complexity_score"),
        F.avg(F.col("requires_equipment").cast("double")).alias("equipment_share"))


def _muscle_rows(cat: DataFrame) -> DataFrame:
    """One row per (catalog row, distinct muscle of its all_muscles)."""
    return cat.select("id", "primaryMuscles", "secondaryMuscles",
                      F.explode(F.array_distinct("all_muscles")).alias("muscle")) \
        .where(F.col("muscle").isNotNull())


def muscle_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per muscle: catalog rows working it as main, as secondary, and at all."""
    m = _muscle_rows(exercise_catalog_history(spark, tables_dir, unused=("images", "instructions")))
    return m.groupBy("muscle").agg(
        F.count_if(F.array_contains("primaryMuscles", F.col("muscle"))).alias("primary_exercises"),
        F.count_if(F.array_contains("secondaryMuscles", F.col("muscle"))).alias("secondary_exercises"),
        F.count(F.lit(1)).alias("exercises"))


def muscle_exercise_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per muscle: the sorted ids of the catalog rows working it."""
    m = _muscle_rows(exercise_catalog_history(spark, tables_dir, unused=("images", "instructions")))
    idx = m.groupBy("muscle").agg(F.sort_array(F.collect_set("id")).alias("exercise_ids"))
    return idx.select("muscle", F.size("exercise_ids").cast("bigint").alias("exercise_count"), "exercise_ids")


def equipment_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cleaned equipment value: count, equipment flag and mean difficulty."""
    cat = exercise_catalog_history(spark, tables_dir, unused=("images", "instructions"))
    return cat.groupBy("equipment").agg(
        F.count(F.lit(1)).alias("exercises"),
        F.max("requires_equipment").alias("requires_equipment"),
        F.avg("difficulty_score").alias("avg_difficulty_score"))


def exercise_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned names carried by two or more distinct ids, with the sorted ids."""
    rows = exercise_text_clean(spark, tables_dir).where(F.col("name").isNotNull()).select("name", "id")
    pairs = rows.dropDuplicates(["name", "id"])
    out = pairs.groupBy("name").agg(F.count(F.lit(1)).alias("ids"),
                                    F.sort_array(F.collect_list("id")).alias("id_list"))
    return out.where(F.col("ids") >= 2)


def exercise_payload_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per id: landed records, files, distinct payload versions, first/last seen."""
    t = Tables(spark, tables_dir)
    feed = t.exercise_feed.where(F.col("id").isNotNull())
    rows = feed.select("id", "file_id", "pos", row_digest(RECORD_COLUMNS).alias("payload")).dropDuplicates(["file_id", "pos"])
    rows = rows.join(distinct_files(t.landed_files).select("file_id", "modified_at"), "file_id", "left")
    return rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("file_id").alias("files"),
        F.count_distinct("payload").alias("versions"),
        F.min("modified_at").alias("first_seen"),
        F.max("modified_at").alias("last_seen"))


def exercise_name_search(spark: SparkSession, tables_dir: str, q: str = "press") -> DataFrame:
    """Catalog rows whose name contains the cleaned search phrase."""
    cat = exercise_catalog_history(spark, tables_dir, unused=("images", "instructions"))
    phrase = clean_text(F.lit(q))
    return cat.where(F.col("name").contains(phrase)) \
        .select("id", "name", "level", "category", "equipment", "movement_type")


def allowed_value_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw level and category values replaced by their defaults, with counts."""
    feed = Tables(spark, tables_dir).exercise_feed
    recs = feed.where(F.col("id").isNotNull() & F.col("name").isNotNull()) \
        .select("file_id", "pos", "level", "category").dropDuplicates(["file_id", "pos"])
    lv = recs.where(~F.coalesce(F.col("level").isin(list(R.LEVELS)), F.lit(False))) \
        .groupBy(F.col("level").alias("raw_value")).agg(F.count(F.lit(1)).alias("rows")) \
        .select(F.lit("level").alias("field"), "raw_value", F.lit(R.DEFAULT_LEVEL).alias("replacement"), "rows")
    ct = recs.where(~F.coalesce(F.col("category").isin(list(R.CATEGORIES)), F.lit(False))) \
        .groupBy(F.col("category").alias("raw_value")).agg(F.count(F.lit(1)).alias("rows")) \
        .select(F.lit("category").alias("field"), "raw_value", F.lit(R.DEFAULT_CATEGORY).alias("replacement"),
                "rows")
    return lv.unionByName(ct)


def snapshot_metadata(feed: DataFrame, ctx: RunContext) -> DataFrame:
    """Snapshot metadata of raw records: total and the three sorted domains."""
    def domain(values: DataFrame, name: str) -> DataFrame:
        v = values.where(F.col("v").isNotNull() & (F.col("v") != F.lit("")))
        return v.agg(F.sort_array(F.collect_set("v")).alias(name))

    total = feed.agg(F.count(F.lit(1)).cast("bigint").alias("total_exercises"))
    parts = domain(feed.select(F.explode("primaryMuscles").alias("v")), "body_parts")
    equip = domain(feed.select(F.col("equipment").alias("v")), "equipment")
    targets = domain(feed.select(F.col("category").alias("v")), "targets")
    one = merge_single_rows(total, parts, equip, targets)
    empty = F.array().cast("array<string>")
    return one.select(F.coalesce("total_exercises", F.lit(0).cast("bigint")).alias("total_exercises"),
                      *[F.coalesce(c, empty).alias(c) for c in ("body_parts", "equipment", "targets")],
                      F.lit(ctx.scraped_at).alias("scraped_at"))


def exercise_snapshot_build(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                            ctx: RunContext | None = None) -> DataFrame:
    """Write one raw snapshot of all landed records with their domains; return its metadata row.

    The snapshot is a time-stamped folder in ``output_dir``, or in the session's work folder if none is given.
    """
    ctx = ctx or RunContext()
    output_dir = output_dir or work_dir(spark, "exercise_snapshot")
    feed = select_as(Tables(spark, tables_dir).exercise_feed, FEED_COLUMNS)
    meta = snapshot_metadata(feed, ctx)
    paths = write_snapshot(feed, meta, output_dir, ctx)
    return spark.read.schema(meta.schema).json(paths["metadata"])


def snapshot_total_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exercise files whose declared total differs from their landed records."""
    t = Tables(spark, tables_dir)
    actual = t.exercise_feed.groupBy("file_id").agg(F.count_distinct("pos").alias("actual"))
    snaps = t.exercise_snapshots.select("file_id", F.col("metadata.total_exercises").alias("declared"))
    out = snaps.join(actual, "file_id", "left").withColumn("actual", F.coalesce("actual", F.lit(0)).cast("bigint"))
    return out.where(F.col("declared").isNull() | (F.col("declared") != F.col("actual"))) \
        .select("file_id", "declared", "actual")


def scraped_at_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scrape time text of each exercise file parsed, with the format it used."""
    raw = F.col("metadata.scraped_at")
    return Tables(spark, tables_dir).exercise_snapshots.select(
        "file_id", raw.alias("scraped_at_raw"), parse_scrape_time(raw).alias("scraped_at"),
        scrape_time_format(raw).alias("format"))


def late_snapshot_detection(spark: SparkSession, tables_dir: str, max_lag_hours: float = 168) -> DataFrame:
    """Exercise files that landed more than ``max_lag_hours`` after their scrape."""
    t = Tables(spark, tables_dir)
    scraped = scraped_at_normalize(spark, tables_dir).select("file_id", "scraped_at")
    files = distinct_files(t.landed_files).select("file_id", "modified_at")
    out = scraped.join(files, "file_id").where(F.col("scraped_at").isNotNull())
    lag = (F.unix_micros("modified_at") - F.unix_micros("scraped_at")) / F.lit(3.6e9)
    return out.withColumn("lag_hours", lag).where(F.col("lag_hours") > F.lit(float(max_lag_hours))) \
        .select("file_id", "scraped_at", "modified_at", "lag_hours")


# Domains of a snapshot, as its metadata document names them, and the record
# field each is drawn from.
SNAPSHOT_DOMAINS = (("body_parts", "primaryMuscles"), ("equipment", "equipment"), ("targets", "category"))


def domain_values(feed: DataFrame) -> DataFrame:
    """Distinct (file_id, domain, value) of raw records; empty and null values left out."""
    parts = []
    for domain, field in SNAPSHOT_DOMAINS:
        col = F.explode_outer(field) if field == "primaryMuscles" else F.col(field)
        parts.append(feed.select("file_id", F.lit(domain).alias("domain"), col.alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("value").isNotNull() & (F.col("value") != F.lit(""))).distinct()


def exercise_catalog_domains_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Domain values that appear in or disappear from each exercise snapshot file.

    Snapshot files are taken in landing order (modification time, path, id);
    each file's body parts, equipment and targets are compared with those of
    the file before it.  Every value of the first file counts as appeared.
    """
    t = Tables(spark, tables_dir)
    listed = distinct_files(t.landed_files).select("file_id", "file_path", "modified_at")
    files = t.exercise_snapshots.select("file_id").distinct().join(listed, "file_id")
    seq = with_sequence_index(files, [F.col("modified_at"), F.col("file_path"), F.col("file_id")]) \
        .select("file_id", "seq")
    prev = seq.select("file_id", (F.col("seq") + 1).alias("seq")).withColumnRenamed("file_id", "prev_file_id")
    pairs = seq.join(prev, "seq", "left").select("file_id", "prev_file_id")
    values = domain_values(t.exercise_feed.join(files.select("file_id"), "file_id"))
    keys = ["domain", "value"]
    cur = values.join(pairs, "file_id")
    appeared = cur.join(values.withColumnRenamed("file_id", "prev_file_id"), ["prev_file_id", *keys], "left_anti") \
        .withColumn("change", F.lit("appeared"))
    earlier = values.withColumnRenamed("file_id", "prev_file_id").join(pairs, "prev_file_id")
    gone = earlier.join(values, ["file_id", *keys], "left_anti").withColumn("change", F.lit("disappeared"))
    cols = ["file_id", "prev_file_id", "domain", "value", "change"]
    return appeared.select(*cols).unionByName(gone.select(*cols))
