"""Rule tables and row-local steps of the exercise catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fitforge.functions.recode import coerce_allowed, lookup, recode_elements
from fitforge.functions.text import clean_text, contains_any
from fitforge.operators.schema import ensure_columns, present

# Allowed levels and their difficulty scores.
LEVELS = ("beginner", "intermediate", "expert")
DEFAULT_LEVEL = "intermediate"
DIFFICULTY = {"beginner": 1, "intermediate": 2, "expert": 3}
# Allowed categories.
CATEGORIES = ("strength", "cardio", "plyometrics", "powerlifting",
              "olympic weightlifting", "stretching", "strongman")
DEFAULT_CATEGORY = "strength"
# Free-text fields that are trimmed and lower-cased.
TEXT_FIELDS = ("name", "equipment", "force", "mechanic", "category")
# Short muscle names and their full names.
MUSCLE_ALIASES = {"abs": "abdominals", "quads": "quadriceps", "lats": "lats", "traps": "trapezius"}
# Equipment values that mean no equipment is needed.
NO_EQUIPMENT = ("body only", "none")
# Keywords of the movement classification, tested in this order.
PUSH_WORDS = ("push", "press", "chest", "triceps", "shoulders")
PULL_WORDS = ("pull", "row", "back", "biceps", "lats")
CATEGORY_MOVEMENTS = ("cardio", "stretching")
DEFAULT_SOURCE = "ExerciseDB"

LIST_FIELDS = ("primaryMuscles", "secondaryMuscles", "instructions")
REQUIRED = {
    "name": T.StringType(), "id": T.StringType(), "category": T.StringType(),
    "equipment": T.StringType(), "primaryMuscles": T.ArrayType(T.StringType()),
    "level": T.StringType(), "secondaryMuscles": T.ArrayType(T.StringType()),
    "instructions": T.ArrayType(T.StringType()),
}


def empty_list() -> Column:
    """An empty array<string> literal."""
    return F.array().cast(T.ArrayType(T.StringType()))


def is_valid(df: DataFrame) -> Column:
    """Required-field rule: id and name are present (empty text passes)."""
    return F.col("id").isNotNull() & F.col("name").isNotNull()


def apply_defaults(df: DataFrame) -> DataFrame:
    """List guards and allowed-value coercion (no row is dropped here).

    The level and category tests are exact, so they run before any cleaning.
    """
    df = ensure_columns(df, REQUIRED)
    return df.withColumns({
        **{c: F.coalesce(F.col(c), empty_list()) for c in LIST_FIELDS},
        "level": coerce_allowed(F.col("level"), LEVELS, DEFAULT_LEVEL),
        "category": coerce_allowed(F.col("category"), CATEGORIES, DEFAULT_CATEGORY),
    })


def validate(df: DataFrame) -> DataFrame:
    """Drop rows without id or name; guard lists; coerce level and category."""
    df = ensure_columns(df, REQUIRED)
    return apply_defaults(df.where(is_valid(df)))


def clean_texts(df: DataFrame) -> DataFrame:
    """Trim Unicode white space and lower-case the free-text fields present."""
    return df.withColumns({c: clean_text(F.col(c)) for c in TEXT_FIELDS if c in df.columns})


def fields_cleaned(df: DataFrame) -> int:
    """How many of the free-text fields the cleaning step treats in ``df``."""
    return sum(1 for c in TEXT_FIELDS if c in df.columns)


def normalize_muscles(df: DataFrame) -> DataFrame:
    """Recode muscle lists; add all_muscles, muscle_count and exercise_type."""
    df = df.withColumns({c: recode_elements(F.col(c), MUSCLE_ALIASES)
                         for c in ("primaryMuscles", "secondaryMuscles") if c in df.columns})
    allm = F.array_distinct(F.concat(F.col("primaryMuscles"), F.col("secondaryMuscles")))
    df = df.withColumn("all_muscles", allm)
    df = df.withColumn("muscle_count", F.size("all_muscles"))
    return df.withColumn("exercise_type", F.when(F.col("muscle_count") > 2, F.lit("compound"))
                         .otherwise(F.lit("isolation")))


def movement_type(name: Column, category: Column) -> Column:
    """Keyword classification of a cleaned name: push, pull, category or other."""
    n = F.coalesce(name, F.lit(""))
    return (F.when(contains_any(n, PUSH_WORDS), F.lit("push"))
            .when(contains_any(n, PULL_WORDS), F.lit("pull"))
            .when(category.isin(list(CATEGORY_MOVEMENTS)), category)
            .otherwise(F.lit("other")))


def score(df: DataFrame) -> DataFrame:
    """Difficulty, instruction count, complexity, equipment need, movement type."""
    difficulty = lookup(F.col("level"), DIFFICULTY).cast("int")
    count = F.size("instructions")
    out = df.withColumns({"difficulty_score": difficulty, "instruction_count": count})
    out = out.withColumn("complexity_score",
                         F.col("difficulty_score") + F.col("instruction_count") / F.lit(10.0))
    need = ~F.coalesce(F.col("equipment").isin(list(NO_EQUIPMENT)), F.lit(True))
    return out.withColumns({
        "requires_equipment": need,
        "movement_type": movement_type(F.col("name"), F.col("category")),
    })


def enrich(df: DataFrame) -> DataFrame:
    """Muscle normalization followed by scoring (rows already validated and cleaned)."""
    return score(normalize_muscles(df))


def completeness(df: DataFrame) -> Column:
    """Number of filled fields of a raw record (scalars non-empty, lists non-empty)."""
    n = F.lit(0)
    for c in ("name", "level", "category", "equipment", "force", "mechanic"):
        n = n + F.when(F.col(c).isNotNull() & (F.col(c) != F.lit("")), 1).otherwise(0)
    for c in ("primaryMuscles", "secondaryMuscles", "instructions", "images"):
        n = n + F.when(F.coalesce(F.size(F.col(c)) > 0, F.lit(False)), 1).otherwise(0)
    return n


def lineage(df: DataFrame, snapshots: DataFrame, processed_at: str) -> DataFrame:
    """Add data_source, scraped_at and processed_at from the row's own file.

    ``snapshots`` holds one row per file; the join is keyed by file_id and
    Spark broadcasts the side when its measured size allows, else shuffles.
    """
    meta = snapshots.select("file_id", F.col("metadata.source").alias("_src"),
                            F.col("metadata.scraped_at").alias("_scr"))
    out = df.join(meta, "file_id", "left")
    return (out.withColumn("data_source", F.coalesce("_src", F.lit(DEFAULT_SOURCE)))
            .withColumn("scraped_at", F.coalesce("_scr", F.lit(processed_at)))
            .withColumn("processed_at", F.lit(processed_at))
            .drop("_src", "_scr"))
