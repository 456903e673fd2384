"""Files processed on their own, the release gate and the relational tables."""

from __future__ import annotations

from compare import assert_same
from pyspark.sql import functions as F
from fitforge.plans.catalog_tables import catalog_relational_tables, write_relational_tables
from fitforge.plans.exercise_catalog_sql import  LIST_ELEMENTS_SQL
from fitforge.plans.nutrition import nutrition_balance


def test_relational_tables(spark, dataset):
    folder, con = dataset
    assert_same(catalog_relational_tables(spark, folder), con, LIST_ELEMENTS_SQL)


def test_relational_tables_keep_null_and_repeated_elements(spark, tmp_path):
    lists = "primaryMuscles array<string>, secondaryMuscles array<string>, instructions array<string>, images array<string>, all_muscles array<string>"
    rows = [("a", ["lats", "lats"], [], [None, ""], None, ["lats"]), ("b", None, None, None, None, None)]
    got = write_relational_tables(spark.createDataFrame(rows, f"id string, {lists}"), str(tmp_path)).collect()
    assert sorted((r.list, r.position, r.value or repr(r.value)) for r in got) == [
        ("instructions", 1, "None"), ("instructions", 2, "''"), ("primaryMuscles", 1, "lats"), ("primaryMuscles", 2, "lats")]
    assert spark.read.parquet(f"{tmp_path}/exercises").columns == ["id"]


def test_nutrition_balance(spark, tmp_path):
    log = spark.createDataFrame(
        [(1, "2024-01-01", 500.0, 200.0), (1, "2024-01-01", 250.0, 200.0), (1, "2024-01-02", 100.0, 90.0), (2, "2024-01-05", 2000.0, 200.0),
         (1, "2024-01-03", float("nan"), 5.0), (1, "2024-01-03", 5.0, 0.0), (None, "2024-01-03", 5.0, 5.0), (1, None, 5.0, 5.0)],
        "user long, day string, grams double, kcal_per_100g double").withColumn("day", F.to_date("day"))
    profiles = spark.createDataFrame([(1, "runner")], "user long, profile string")
    got = {tuple(r) for r in nutrition_balance(log, profiles, f"{tmp_path}/rejected").collect()}
    assert got == {("runner", "2024-01", 2, 795.0, 0.5, 0.0), (None, "2024-01", 1, 4000.0, 0.0, 1.0)}
    assert spark.read.parquet(f"{tmp_path}/rejected").count() == 4
