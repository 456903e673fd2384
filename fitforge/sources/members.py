"""Gym-member rows: raw CSV text, normalized column names, typed measures."""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fitforge.functions.numbers import null_if_missing, parse_decimal

# Numeric measures of a member row, in table order.
MEASURES = (
    "age", "weight_kg", "height_m", "max_bpm", "avg_bpm", "resting_bpm",
    "session_duration_hours", "calories_burned", "body_fat_pct",
    "water_intake_liters", "workout_frequency_days_week", "bmi",
)
# Text fields of a member row.
TEXT_FIELDS = ("gender", "workout_type", "experience_level")

MEMBER_COLUMNS = (
    "age", "gender", "weight_kg", "height_m", "max_bpm", "avg_bpm", "resting_bpm",
    "session_duration_hours", "calories_burned", "workout_type", "body_fat_pct",
    "water_intake_liters", "workout_frequency_days_week", "experience_level", "bmi",
)

# Header names of the upstream CSV after lower-casing and spaces to '_',
# mapped to the column names used by the rules.
HEADER_ALIASES = {
    "weight_(kg)": "weight_kg",
    "height_(m)": "height_m",
    "session_duration_(hours)": "session_duration_hours",
    "fat_percentage": "body_fat_pct",
    "body_fat_%": "body_fat_pct",
    "water_intake_(liters)": "water_intake_liters",
    "workout_frequency_(days/week)": "workout_frequency_days_week",
}


def normalize_name(name: str) -> str:
    """Lower-case a header name and turn spaces into '_' (no trimming)."""
    return name.lower().replace(" ", "_")


def read_member_csv(spark: SparkSession, path: str, aliases: dict | None = None) -> DataFrame:
    """Read member CSV files with a header, every field as text.

    The header line is read first to build an explicit all-text schema (so no
    type is ever inferred), names are normalized and known upstream names are
    mapped to the rule names.  Adds ``file_path`` and ``line_no`` (1-based data
    line within its file).  ``line_no`` comes from the row's byte offset inside
    its file split, so it is stable under any split size.
    """
    aliases = HEADER_ALIASES if aliases is None else aliases
    first = spark.read.text(path).limit(1).collect()
    if not first:
        header = []
    else:
        header = next(csv.reader([first[0][0]]))
    names = [aliases.get(normalize_name(h), normalize_name(h)) for h in header]
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    df = (spark.read.schema(schema).option("header", True).option("multiLine", False)
          .option("enforceSchema", True).csv(path)
          .withColumn("file_path", F.col("_metadata.file_path"))
          .withColumn("_block", F.col("_metadata.file_block_start"))
          .withColumn("_mono", F.monotonically_increasing_id()))
    return with_line_numbers(df)


def with_line_numbers(df: DataFrame) -> DataFrame:
    """Number the data lines of each file from 1, in file order.

    Rows of one file split are consecutive in one task, so the offset inside
    a split is ``_mono - min(_mono)``; the lines of earlier splits of the same
    file are added from a small per-split count.  No row is moved to do this:
    only the per-split table (one row per split) is aggregated.  Spark
    plans the join from measured sizes.
    """
    splits = df.groupBy("file_path", "_block").agg(
        F.min("_mono").alias("_first"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    splits = splits.drop("_n")
    out = df.join(splits, ["file_path", "_block"])
    return (out.withColumn("line_no", (F.col("_mono") - F.col("_first") + F.col("_before") + 1).cast("int"))
            .drop("_block", "_mono", "_first", "_before"))


def type_members(df: DataFrame) -> DataFrame:
    """Missing-value tokens to null, measures to double, text kept as stored.

    Columns absent from the input are left out; other columns pass through.
    """
    exprs = {}
    for c in df.columns:
        if c in MEASURES:
            exprs[c] = parse_decimal(F.col(f"`{c}`"))
        elif c in TEXT_FIELDS:
            exprs[c] = null_if_missing(F.col(f"`{c}`"))
    return df.withColumns(exprs) if exprs else df
