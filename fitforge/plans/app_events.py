"""Engagement reports over the app's event stream table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitforge.sources.tables import Tables

EVENT_COLUMNS = ("event_id", "ts", "user_id", "event_type", "value", "props")


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active users and events per calendar day (repeated rows once)."""
    ev = Tables(spark, tables_dir).events.select(*EVENT_COLUMNS).where(F.col("ts").isNotNull()).distinct()
    return ev.groupBy(F.to_date("ts").alias("day")).agg(
        F.count_distinct("user_id").alias("active_users"), F.count(F.lit(1)).alias("events"))


def user_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week of signup and week since: users active then, and their share of the cohort.

    Events are first reduced to one row per user and week, so a very active user weighs no more than others.
    """
    events = Tables(spark, tables_dir).events.where("user_id is not null and ts is not null")
    weeks = events.groupBy("user_id", F.trunc(F.to_date("ts"), "week").alias("week")).agg(
        F.max("ts").alias("last"), F.min(F.when(F.col("event_type") == "signup", F.col("ts"))).alias("signup"))
    signups = weeks.groupBy("user_id").agg(F.min("signup").alias("signup")).where("signup is not null")
    active = weeks.drop("signup").join(signups, "user_id").where("last >= signup").withColumn(
        "cohort_week", F.trunc(F.to_date("signup"), "week"))
    counts = active.groupBy("cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("week_number")).agg(
        F.count(F.lit(1)).alias("active_users"))
    # every user is active in the week of the signup
    cohorts = counts.where("week_number = 0").select("cohort_week", F.col("active_users").alias("cohort_users"))
    return counts.join(cohorts, "cohort_week").select(
        "cohort_week", "week_number", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention"))


def signup_purchase_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with a signup, those purchasing at or after their first signup, and the rate."""
    ev = Tables(spark, tables_dir).events.where(
        F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("event_type").isNotNull())
    per_user = ev.where(F.col("event_type").isin("signup", "purchase")).groupBy("user_id").agg(
        F.min(F.when(F.col("event_type") == "signup", F.col("ts"))).alias("first_signup"),
        F.max(F.when(F.col("event_type") == "purchase", F.col("ts"))).alias("last_purchase"))
    users = per_user.agg(
        F.count_if(F.col("first_signup").isNotNull()).alias("signup_users"),
        F.count_if(F.col("last_purchase") >= F.col("first_signup")).alias("converted_users"))
    return users.select(
        F.col("signup_users").cast("bigint").alias("signup_users"),
        F.col("converted_users").cast("bigint").alias("converted_users"),
        F.when(F.col("signup_users") > 0, F.col("converted_users") / F.col("signup_users"))
        .alias("conversion_rate"))
