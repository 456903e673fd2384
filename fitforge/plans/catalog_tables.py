"""The nested exercise catalog as flat tables for a relational store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitforge.plans.exercise_catalog import exercise_catalog_history
from fitforge.session import ensure_checkpoint_dir, work_dir

# Child tables and the list columns whose elements they hold.
CHILD_TABLES = {
    "exercise_muscles": ("primaryMuscles", "secondaryMuscles"),
    "exercise_instructions": ("instructions",),
    "exercise_images": ("images",),
}


def write_relational_tables(catalog: DataFrame, folder: str) -> DataFrame:
    """Write ``exercises`` and its child tables as Parquet into ``folder``; return all child rows.

    A child row is (id, list, position, value), one per list element, null elements included. Raises
    ValueError if a child row names an exercise that ``exercises`` lacks.
    """
    spark = catalog.sparkSession
    ensure_checkpoint_dir(spark)
    catalog = catalog.checkpoint()
    lists = [c for columns in CHILD_TABLES.values() for c in columns]
    catalog.drop(*lists, "all_muscles").write.parquet(f"{folder}/exercises")
    for table, columns in CHILD_TABLES.items():
        named = F.explode(F.array(*[F.struct(F.lit(c).alias("list"), F.col(c).alias("items")) for c in columns]))
        elements = catalog.select("id", named.alias("one")).select("id", "one.list", F.posexplode("one.items").alias("position", "value"))
        elements.withColumn("position", F.col("position") + 1).write.parquet(f"{folder}/{table}")
    children = spark.read.parquet(*[f"{folder}/{table}" for table in CHILD_TABLES])
    if not children.join(spark.read.parquet(f"{folder}/exercises"), "id", "left_anti").isEmpty():
        raise ValueError(f"child rows without an exercise in {folder}")
    return children


def catalog_relational_tables(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The list elements of every catalog exercise, written as child tables of ``exercises``."""
    return write_relational_tables(exercise_catalog_history(spark, tables_dir), folder or work_dir(spark, "catalog_tables"))
