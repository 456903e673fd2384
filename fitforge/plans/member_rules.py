"""Rule tables and row-local steps of the member profile job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitforge.functions.numbers import bucketize, round_half_even
from fitforge.functions.recode import lookup, recode
from fitforge.functions.text import clean_text

# Inclusive range rules, in reporting order: (column, low, high, rule name).
RANGE_RULES = (
    ("age", 15, 100, "age_range"),
    ("weight_kg", 30, 200, "weight_range"),
    ("height_m", 1.2, 2.2, "height_range"),
    ("bmi", 10, 50, "bmi_range"),
    ("max_bpm", 40, 220, "max_bpm_range"),
    ("avg_bpm", 40, 220, "avg_bpm_range"),
)
GENDER_CODES = {"male": "M", "m": "M", "female": "F", "f": "F"}
EXPERIENCE_CODES = {"1": "beginner", "2": "intermediate", "3": "expert"}
EXPERIENCE_SCORES = {"beginner": 1, "intermediate": 2, "expert": 3}
TEXT_FIELDS = ("gender", "workout_type", "experience_level")
BMI_BUCKETS = ((18.5, 25, 30), ("underweight", "normal", "overweight", "obese"))
AGE_BUCKETS = ((25, 35, 45, 55), ("18-24", "25-34", "35-44", "45-54", "55+"))
BODY_FAT_LABELS = ("essential", "athletic", "fit", "average", "obese")
BODY_FAT_BOUNDS_M = (6, 14, 18, 25)
BODY_FAT_BOUNDS_OTHER = (14, 21, 25, 32)
DATA_SOURCE = "Kaggle - Gym Members Exercise Dataset"
PERSON = ("age", "gender", "weight_kg", "height_m")


def rule_passes(column: str, low: float, high: float) -> Column:
    """True when the value lies in [low, high]; null fails."""
    c = F.col(f"`{column}`")
    return F.coalesce(c.between(F.lit(float(low)), F.lit(float(high))), F.lit(False))


def active_rules(df: DataFrame) -> list[tuple]:
    """The range rules whose column exists in ``df``."""
    return [r for r in RANGE_RULES if r[0] in df.columns]


def passes_all(df: DataFrame) -> Column:
    out = F.lit(True)
    for c, lo, hi, _ in active_rules(df):
        out = out & rule_passes(c, lo, hi)
    return out


def failed_rules(df: DataFrame) -> Column:
    """Names of the range rules a row fails, in rule order."""
    flags = [F.when(~rule_passes(c, lo, hi), F.lit(name)) for c, lo, hi, name in active_rules(df)]
    if not flags:
        return F.array().cast("array<string>")
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def validate(df: DataFrame) -> DataFrame:
    """Keep rows passing every range rule whose column exists."""
    return df.where(passes_all(df))


def recode_texts(df: DataFrame) -> DataFrame:
    """Trim and lower-case gender, workout type and experience; recode codes."""
    ex = {}
    if "gender" in df.columns:
        ex["gender"] = recode(clean_text(F.col("gender")), GENDER_CODES)
    if "workout_type" in df.columns:
        ex["workout_type"] = clean_text(F.col("workout_type"))
    if "experience_level" in df.columns:
        ex["experience_level"] = recode(clean_text(F.col("experience_level").cast("string")),
                                        EXPERIENCE_CODES)
    return df.withColumns(ex) if ex else df


def fields_cleaned(df: DataFrame) -> int:
    return sum(1 for c in TEXT_FIELDS if c in df.columns)


def enrich(df: DataFrame) -> DataFrame:
    """Categories and scores; each is added only when its inputs exist."""
    def c(n: str) -> Column:
        return F.col(f"`{n}`")

    def has(*n: str) -> bool:
        return all(x in df.columns for x in n)

    ex = {}
    if has("bmi"):
        ex["bmi_category"] = bucketize(c("bmi"), *BMI_BUCKETS)
    if has("age"):
        ex["age_group"] = bucketize(c("age"), *AGE_BUCKETS)
    if has("max_bpm", "calories_burned", "workout_frequency_days_week"):
        raw = (c("max_bpm") / F.lit(220.0) * F.lit(20.0)
               + c("calories_burned") / F.lit(100.0) * F.lit(30.0)
               + c("workout_frequency_days_week") * F.lit(10.0))
        ex["fitness_score"] = round_half_even(raw, 2)
    if has("max_bpm", "avg_bpm"):
        ex["heart_rate_reserve"] = c("max_bpm") - c("avg_bpm")
    if has("calories_burned", "session_duration_hours"):
        ex["calorie_burn_rate"] = round_half_even(F.try_divide(c("calories_burned"),
                                                               c("session_duration_hours")), 2)
    if has("body_fat_pct", "gender"):
        ex["body_fat_category"] = F.when(
            c("gender") == F.lit("M"), bucketize(c("body_fat_pct"), BODY_FAT_BOUNDS_M, BODY_FAT_LABELS)
        ).otherwise(bucketize(c("body_fat_pct"), BODY_FAT_BOUNDS_OTHER, BODY_FAT_LABELS))
    if has("experience_level"):
        ex["experience_score"] = lookup(c("experience_level"), EXPERIENCE_SCORES).cast("int")
    return df.withColumns(ex) if ex else df
