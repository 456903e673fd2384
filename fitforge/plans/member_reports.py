"""Reports over member profiles and member rows.

Grouped reports aggregate with map-side partial aggregation.  Top-k per
group uses ``rank() <= k`` which Spark executes with a per-task group limit
before the shuffle, so even a group holding a third of the rows sends only
its local top-k (with ties) across the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitforge.functions.numbers import bucketize, is_missing, null_if_missing, parse_decimal
from fitforge.operators.schema import select_as
from fitforge.plans import member_rules as R
from fitforge.plans.member_profiles import (
    IDENT, ORDER, TYPED_COLUMNS, enriched_rows, member_profiles_history, member_text_recode,
    member_validate, with_source_order,
)
from fitforge.sources.landing import distinct_files
from fitforge.sources.members import MEASURES, MEMBER_COLUMNS
from fitforge.sources.tables import Tables


# Member columns that these scores are made from.
FITNESS_INPUTS = ("max_bpm", "calories_burned", "workout_frequency_days_week")
BURN_RATE_INPUTS = ("calories_burned", "session_duration_hours")


def _profiles(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Profiles with the given member columns and the scores they give."""
    return member_profiles_history(spark, tables_dir, columns=sorted(set(columns)))


def member_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles per (age group, gender, BMI category, workout type) with means."""
    p = _profiles(spark, tables_dir, "age", "gender", "bmi", "workout_type", *FITNESS_INPUTS, *BURN_RATE_INPUTS)
    return p.groupBy("age_group", "gender", "bmi_category", "workout_type").agg(
        F.count(F.lit(1)).alias("members"),
        F.avg("fitness_score").alias("avg_fitness_score"),
        F.avg("calories_burned").alias("avg_calories_burned"),
        F.avg("session_duration_hours").alias("avg_session_hours"))


def workout_type_ranking(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Workout types ranked by profiles, with share and mean burn rate (top k, ties kept)."""
    p = _profiles(spark, tables_dir, "workout_type", *BURN_RATE_INPUTS)
    g = p.groupBy("workout_type").agg(F.count(F.lit(1)).alias("sessions"),
                                      F.avg("calorie_burn_rate").alias("avg_calorie_burn_rate"))
    # One row per workout type: the ranking window runs over that small table.
    w_all = Window.partitionBy()
    ranked = g.withColumn("rank", F.rank().over(Window.orderBy(F.col("sessions").desc())).cast("int")) \
        .withColumn("share", F.col("sessions") / F.sum("sessions").over(w_all))
    return ranked.where(F.col("rank") <= k).select("rank", "workout_type", "sessions", "share",
                                                   "avg_calorie_burn_rate")


def member_intensity_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intensity per (workout type, experience level)."""
    p = _profiles(spark, tables_dir, "workout_type", "experience_level", "max_bpm", "avg_bpm", "resting_bpm", *BURN_RATE_INPUTS)
    return p.groupBy("workout_type", "experience_level").agg(
        F.count(F.lit(1)).alias("members"),
        F.avg("heart_rate_reserve").alias("avg_heart_rate_reserve"),
        F.avg("calorie_burn_rate").alias("avg_calorie_burn_rate"),
        F.avg("max_bpm").alias("avg_max_bpm"),
        F.avg("resting_bpm").alias("avg_resting_bpm"))


QUANTILE_MEASURES = ("bmi", "fitness_score", "calorie_burn_rate")
PERCENTILES = (0.25, 0.5, 0.75, 0.95)


def member_measure_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p25/p50/p75/p95 per workout type and measure.

    ``percentile_approx`` keeps a mergeable sketch per group; with the given
    accuracy the rank error is at most 1/accuracy of the group size.
    """
    p = _profiles(spark, tables_dir, "workout_type", "bmi", *FITNESS_INPUTS, *BURN_RATE_INPUTS)
    stacked = p.select("workout_type", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
        for m in QUANTILE_MEASURES])).alias("s")).select("workout_type", "s.measure", "s.value")
    q = stacked.groupBy("workout_type", "measure").agg(
        F.percentile_approx("value", list(PERCENTILES), accuracy).alias("q"))
    return q.select("workout_type", "measure",
                    *[F.col("q")[i].alias(f"p{int(round(x * 100))}") for i, x in enumerate(PERCENTILES)])


def distinct_member_estimate(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct persons per workout type."""
    rows = member_text_recode(spark, tables_dir)
    person = F.struct(*[F.col(c) for c in R.PERSON])
    return rows.groupBy("workout_type").agg(
        F.approx_count_distinct(person, rsd).cast("double").alias("persons"))


def _listed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_files(Tables(spark, tables_dir).landed_files).select("file_id", "modified_at")


def member_recurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person: records, distinct files and the time span of those files."""
    rows = enriched_rows(Tables(spark, tables_dir).member_rows).dropDuplicates(IDENT)
    rows = rows.select(*R.PERSON, "file_id").join(_listed(spark, tables_dir), "file_id", "left")
    return rows.groupBy(*R.PERSON).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("file_id").alias("files"),
        F.min("modified_at").alias("first_seen"), F.max("modified_at").alias("last_seen"))


def member_progression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per age group and gender: returning members, how many raised their fitness score, and the mean change.

    A member's first and last sessions are compared, in the order in which the files landed.
    """
    t = Tables(spark, tables_dir)
    rows = enriched_rows(t.member_rows).where(F.col("fitness_score").isNotNull())
    rows = with_source_order(rows.select(*IDENT, *R.PERSON, "age_group", "fitness_score"), t.landed_files, listed_first=False)
    members = rows.groupBy(*R.PERSON, "age_group").agg(
        F.min(ORDER).alias("first"), F.max(ORDER).alias("last"),
        (F.max_by("fitness_score", ORDER) - F.min_by("fitness_score", ORDER)).alias("change"))
    # a repeated row has the same place in the order, so it is no second session
    returning = members.where(F.col("first") < F.col("last"))
    return returning.groupBy("age_group", "gender").agg(
        F.count(F.lit(1)).alias("members"), F.count_if(F.col("change") > 0).alias("progressed"),
        F.avg((F.col("change") > 0).cast("double")).alias("progression_rate"), F.avg("change").alias("avg_change"))


def member_bmi_consistency(spark: SparkSession, tables_dir: str, t: float = 0.5) -> DataFrame:
    """Validated rows whose reported BMI differs from weight / height^2 by more than ``t``."""
    rows = member_validate(spark, tables_dir).dropDuplicates(IDENT)
    computed = F.col("weight_kg") / (F.col("height_m") * F.col("height_m"))
    out = rows.select(*IDENT, "bmi", "weight_kg", "height_m", computed.alias("computed_bmi")) \
        .withColumn("difference", F.col("bmi") - F.col("computed_bmi"))
    return out.where(F.abs("difference") > F.lit(float(t)))


def member_fitness_leaderboard(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top-k profiles by fitness score within each workout type, ties kept."""
    p = _profiles(spark, tables_dir, "workout_type", "age", "gender", *FITNESS_INPUTS).where(F.col("fitness_score").isNotNull())
    w = Window.partitionBy("workout_type").orderBy(F.col("fitness_score").desc())
    ranked = p.select("workout_type", "file_id", "line_no", "fitness_score", "age", "gender") \
        .withColumn("rank", F.rank().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "workout_type", F.col("rank").cast("int").alias("rank"), "file_id", "line_no",
        "fitness_score", "age", "gender")


def member_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions and means per landing month of the file and workout type."""
    rows = enriched_rows(Tables(spark, tables_dir).member_rows).dropDuplicates(IDENT)
    rows = rows.join(_listed(spark, tables_dir), "file_id")
    return rows.groupBy(F.date_format("modified_at", "yyyy-MM").alias("month"), "workout_type").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("calories_burned").alias("avg_calories_burned"),
        F.avg("session_duration_hours").alias("avg_session_hours"),
        F.avg("fitness_score").alias("avg_fitness_score"))


def member_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw member column: records, missing, unparsable and out-of-range values.

    All counters come from one aggregation over the wide rows; the one-row
    result is then turned into one row per column.
    """
    raw = select_as(Tables(spark, tables_dir).member_rows, TYPED_COLUMNS).dropDuplicates(IDENT)
    # Typing is row-local, so raw and typed values are computed side by side.
    pairs = raw.select(*[F.col(c).alias(f"raw_{c}") for c in MEMBER_COLUMNS],
                       *[typed_value(c).alias(f"typed_{c}") for c in MEMBER_COLUMNS])
    bounds = {c: (lo, hi) for c, lo, hi, _ in R.RANGE_RULES}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in MEMBER_COLUMNS:
        rawc, typ = F.col(f"raw_{c}"), F.col(f"typed_{c}")
        aggs.append(F.count_if(is_missing(rawc)).alias(f"m_{c}"))
        if c in MEASURES:
            aggs.append(F.count_if(~is_missing(rawc) & typ.isNull()).alias(f"u_{c}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"u_{c}"))
        if c in bounds:
            lo, hi = bounds[c]
            aggs.append(F.count_if(typ.isNotNull() & ~typ.between(float(lo), float(hi))).alias(f"o_{c}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"o_{c}"))
    one = pairs.agg(*aggs)
    args = ", ".join(f"'{c}', _rows, `m_{c}`, `u_{c}`, `o_{c}`" for c in MEMBER_COLUMNS)
    return one.selectExpr(
        f"stack({len(MEMBER_COLUMNS)}, {args}) AS (column, rows, missing, unparsable, out_of_range)"
    ).select("column", *[F.col(c).cast("bigint").alias(c) for c in ("rows", "missing", "unparsable",
                                                                    "out_of_range")])


def typed_value(c: str) -> Column:
    """The value member typing gives a raw text column."""
    return parse_decimal(F.col(c)) if c in MEASURES else null_if_missing(F.col(c))


# Share of maximum heart rate reached on average in a session, and its bands.
INTENSITY_BANDS = ((0.6, 0.7, 0.8), ("light", "moderate", "vigorous", "peak"))


def member_intensity_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles per workout type and intensity band (avg_bpm / max_bpm), with the band's share."""
    p = _profiles(spark, tables_dir, "workout_type", "avg_bpm", "max_bpm", *BURN_RATE_INPUTS).where(F.col("max_bpm") > 0)
    ratio = F.col("avg_bpm") / F.col("max_bpm")
    g = p.groupBy("workout_type", bucketize(ratio, *INTENSITY_BANDS).alias("intensity_band")).agg(
        F.count(F.lit(1)).alias("sessions"), F.avg("calorie_burn_rate").alias("avg_calorie_burn_rate"))
    # One row per (workout type, band): the share window runs over that small table.
    share = F.col("sessions") / F.sum("sessions").over(Window.partitionBy("workout_type"))
    return g.withColumn("share", share).select("workout_type", "intensity_band", "sessions", "share",
                                               "avg_calorie_burn_rate")
