"""Energy intake from a food log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOW_KCAL = 1500
HIGH_KCAL = 3000


def _positive(column: str) -> Column:
    """Present, finite and above 0; NaN sorts above infinity."""
    return F.coalesce((F.col(column) > 0) & (F.col(column) < float("inf")), F.lit(False))


def nutrition_balance(food_log: DataFrame, profiles: DataFrame, rejected_path: str,
                      low: float = LOW_KCAL, high: float = HIGH_KCAL) -> DataFrame:
    """Per profile and month: days with entries, mean daily intake, shares of days below ``low`` and above ``high``.

    ``food_log`` has (user, day, grams, kcal_per_100g), ``profiles`` (user, profile) with one row per user.
    Entries without a user or day, or without a positive amount and energy value, are written to ``rejected_path``.
    """
    usable = F.col("user").isNotNull() & F.col("day").isNotNull() & _positive("grams") & _positive("kcal_per_100g")
    food_log.where(~usable).write.parquet(rejected_path)
    days = food_log.where(usable).groupBy("user", "day").agg(F.sum(F.col("grams") * F.col("kcal_per_100g") / 100).alias("kcal"))
    return days.join(profiles, "user", "left").groupBy("profile", F.date_format("day", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("user_days"), F.avg("kcal").alias("avg_kcal"),
        F.avg((F.col("kcal") < low).cast("double")).alias("deficit_share"),
        F.avg((F.col("kcal") > high).cast("double")).alias("excess_share"))
