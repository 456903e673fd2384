"""The member profile job and its stages.

typed read -> range validation -> text recode -> enrichment (row-local)
keep first per person (age, gender, weight, height; nulls equal)

Source order of a row is its file's ``modified_at``, ``file_path``, then
``file_id`` and ``line_no``; unlisted files come last.  The keep-first step
is an aggregation with an explicit order, so the frequent default profile
is reduced inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fitforge.context import RunContext
from fitforge.operators.combine import alerted, checks_table, merge_single_rows
from fitforge.operators.dedup import keep_first, keep_last
from fitforge.operators.schema import select_as
from fitforge.plans import member_rules as R
from fitforge.session import work_dir
from fitforge.sources.landing import distinct_files, source_order
from fitforge.sources.members import MEMBER_COLUMNS, type_members
from fitforge.sources.tables import Tables

TYPED_COLUMNS = ["file_id", "line_no", *MEMBER_COLUMNS]
ENRICHED_COLUMNS = TYPED_COLUMNS + [
    "bmi_category", "age_group", "fitness_score", "heart_rate_reserve",
    "calorie_burn_rate", "body_fat_category", "experience_score",
]
PROFILE_COLUMNS = ENRICHED_COLUMNS + ["data_source", "processed_at"]
ORDER = "_order"
IDENT = ["file_id", "line_no"]


def typed_rows(rows: DataFrame) -> DataFrame:
    """Raw text rows to typed rows (missing tokens null, measures double)."""
    return select_as(type_members(select_as(rows, TYPED_COLUMNS)), TYPED_COLUMNS)


def with_source_order(df: DataFrame, listing: DataFrame, listed_first: bool = True) -> DataFrame:
    files = distinct_files(listing).select("file_id", F.col("file_path").alias("_path"),
                                           F.col("modified_at").alias("_mtime"))
    out = df.join(files, "file_id", "left")
    cols = [c for c in df.columns]
    out = out.withColumnsRenamed({"_path": "file_path", "_mtime": "modified_at"}) \
        .withColumn("_pos", F.col("line_no"))
    return out.withColumn(ORDER, source_order(listed_first)).select(*[F.col(f"`{c}`") for c in cols], ORDER)


def enriched_rows(rows: DataFrame) -> DataFrame:
    return R.enrich(R.recode_texts(R.validate(typed_rows(rows))))


@dataclass
class ProfileStages:
    records: DataFrame   # typed rows with _order (repeats included)
    profiles: DataFrame  # PROFILE_COLUMNS, or those that the chosen member columns give


def build_profiles(rows: DataFrame, listing: DataFrame, ctx: RunContext | None = None,
                   columns: Sequence[str] = MEMBER_COLUMNS) -> ProfileStages:
    """Type, validate, recode and deduplicate member rows into profiles.

    Only the member columns in ``columns`` go through the dedup, and a profile has the categories and scores
    that they give. The dedup keeps a row as one struct, which Spark can't prune by itself.
    """
    ctx = ctx or RunContext()
    records = with_source_order(typed_rows(rows), listing)
    kept = keep_first(R.recode_texts(R.validate(records)), list(R.PERSON), F.col(ORDER), columns=[*IDENT, *columns])
    prof = R.enrich(kept).withColumns({
        "data_source": F.lit(R.DATA_SOURCE), "processed_at": F.lit(ctx.processed_at)})
    return ProfileStages(records, select_as(prof, [c for c in PROFILE_COLUMNS if c in prof.columns]))


# ---------------------------------------------------------------- stages


def member_typed_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw member rows with missing tokens as null and measures as numbers."""
    return typed_rows(Tables(spark, tables_dir).member_rows)


def member_validate(spark: SparkSession, tables_dir: str, counts: Observation | None = None) -> DataFrame:
    """Typed rows passing every range rule.

    After the first run of the result, ``counts.get`` holds its ``rows_in`` and ``rows_kept``, without a second pass.
    """
    typed = member_typed_read(spark, tables_dir)
    flagged = typed.withColumn("_ok", R.passes_all(typed)).observe(
        counts or Observation(), F.count(F.lit(1)).alias("rows_in"), F.count_if("_ok").alias("rows_kept"))
    return flagged.where("_ok").drop("_ok")


def member_text_recode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated rows with cleaned and recoded gender, workout type, experience."""
    return R.recode_texts(R.validate(member_typed_read(spark, tables_dir)))


def member_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recoded rows with body, age, fitness and intensity measures."""
    return select_as(enriched_rows(Tables(spark, tables_dir).member_rows), ENRICHED_COLUMNS)


def _stages(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None,
            columns: Sequence[str] = MEMBER_COLUMNS) -> ProfileStages:
    t = Tables(spark, tables_dir)
    return build_profiles(t.member_rows, t.landed_files, ctx, columns)


def member_profiles_history(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None,
                            columns: Sequence[str] = MEMBER_COLUMNS) -> DataFrame:
    """One profile per person over every landed member row.

    A caller that needs only some member columns, or scores made from them, names them in ``columns``.
    """
    return _stages(spark, tables_dir, ctx, columns).profiles


def quarantine(stages: ProfileStages) -> DataFrame:
    """Rows the profile job does not keep, with the rules that removed them."""
    recs = stages.records.dropDuplicates(IDENT)
    fails = recs.where(~R.passes_all(recs)).select(*IDENT, R.failed_rules(recs).alias("reasons"))
    passing = recs.where(R.passes_all(recs)).select(*IDENT)
    dups = passing.join(stages.profiles.select(*IDENT), IDENT, "left_anti") \
        .withColumn("reasons", F.array(F.lit("duplicate_profile")))
    return fails.unionByName(dups)


def member_quarantine(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Every landed member row the profile job drops, with its reasons.

    The rows are added to the Parquet table ``table``, which is returned; if none is given, to a new one in the session's work folder.
    """
    table = table or f"{work_dir(spark, 'member_quarantine')}/rows"
    quarantine(_stages(spark, tables_dir, columns=())).write.mode("append").parquet(table)
    return spark.read.parquet(table)


def run_stats(stages: ProfileStages, n_fields: int = len(R.TEXT_FIELDS)) -> DataFrame:
    """total, valid, invalid, duplicates_removed, fields_cleaned in one row.

    The profile table holds one row per distinct person among valid records,
    so its size is a distinct count over those keys: one aggregation over
    key columns, without building the profiles.
    """
    recs = stages.records
    ok = R.passes_all(recs)
    ident = F.struct(*[F.col(c) for c in IDENT])
    person = F.struct(*[F.col(c) for c in R.PERSON])
    keyed = R.recode_texts(recs).select(ident.alias("_id"), ok.alias("_ok"), person.alias("_person"))
    one = keyed.agg(
        F.count_distinct("_id").alias("total"),
        F.count_distinct(F.when(F.col("_ok"), F.col("_id"))).alias("valid"),
        F.count_distinct(F.when(F.col("_ok"), F.col("_person"))).alias("_kept"))
    return one.select(
        F.col("total").cast("bigint").alias("total"), F.col("valid").cast("bigint").alias("valid"),
        (F.col("total") - F.col("valid")).cast("bigint").alias("invalid"),
        (F.col("valid") - F.col("_kept")).cast("bigint").alias("duplicates_removed"),
        F.lit(n_fields).cast("int").alias("fields_cleaned"))


def member_run_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run statistics of the profile job over all landed member rows."""
    return run_stats(_stages(spark, tables_dir))


CHECKS = [(n, n) for n in ("range_rules", "gender_recoded", "experience_known",
                           "duplicate_profile", "lineage_present", "stats_consistent")]
CHECKED_COLUMNS = ("gender", "experience_level", *[rule[0] for rule in R.RANGE_RULES])


def quality_checks(profiles: DataFrame, stats: DataFrame) -> DataFrame:
    """Post-run checks of the profile table: one (check, failures, passed) row each."""
    p = profiles
    summary = p.agg(
        F.count_if(~R.passes_all(p)).alias("range_rules"),
        F.count_if(~F.coalesce(F.col("gender").isin("M", "F"), F.lit(False))).alias("gender_recoded"),
        F.count_if(F.col("experience_score").isNull()).alias("experience_known"),
        (F.count(F.lit(1)) - F.count_distinct(F.struct(*R.PERSON))).alias("duplicate_profile"),
        F.count_if(F.col("data_source").isNull() | F.col("processed_at").isNull()).alias("lineage_present"),
        F.count(F.lit(1)).alias("_rows"))
    both = merge_single_rows(summary, stats.select("total", "valid", "invalid", "duplicates_removed"))
    both = both.withColumn("stats_consistent", F.when(
        (F.col("total") != F.col("valid") + F.col("invalid"))
        | (F.col("_rows") != F.col("valid") - F.col("duplicates_removed")), 1).otherwise(0))
    return checks_table(both, CHECKS)


def member_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks of the member profile output."""
    st = _stages(spark, tables_dir, columns=CHECKED_COLUMNS)
    return alerted(quality_checks(st.profiles, run_stats(st)))


def member_most_recent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One enriched row per person: the latest in source order."""
    t = Tables(spark, tables_dir)
    recs = with_source_order(typed_rows(t.member_rows), t.landed_files, listed_first=False)
    kept = keep_last(R.recode_texts(R.validate(recs)), list(R.PERSON), F.col(ORDER))
    return select_as(R.enrich(kept.drop(ORDER)), ENRICHED_COLUMNS)
