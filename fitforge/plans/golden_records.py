"""One best record per exercise, merged field by field from all its landed versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitforge.functions.text import is_blank
from fitforge.operators.schema import select_as
from fitforge.plans.exercise_catalog import ORDER, with_source_order
from fitforge.plans.exercise_rules import CATEGORIES, LEVELS
from fitforge.sources.exercises import FEED_COLUMNS
from fitforge.sources.tables import Tables

TEXTS = ("name", "level", "category", "equipment", "force", "mechanic")
LISTS = ("primaryMuscles", "secondaryMuscles", "instructions", "images")
FIELDS = ("name", "level", "category", "equipment", *LISTS, "force", "mechanic")
ALLOWED = {"level": LEVELS, "category": CATEGORIES}


def usable(field: str) -> Column:
    """Whether a record's value is worth keeping: text that isn't blank, a list with an element, an allowed value."""
    value = F.col(field)
    if field in LISTS:
        return F.coalesce(F.exists(value, lambda x: x.isNotNull()), F.lit(False))
    return value.isin(list(ALLOWED[field])) if field in ALLOWED else ~is_blank(value)


def merge_versions_by_field(records: DataFrame) -> DataFrame:
    """(id, records, the fields, FIELD_from, gaps_filled) from feed rows with their source order.

    Each field comes from the latest record in which it is usable, and FIELD_from names that record's file. gaps_filled counts fields that
    the latest record couldn't give. Rows without an id are left out, repeated rows count once.

    Every field is an aggregation that Spark combines inside each task, so an id with very many records sends few rows over the network.
    """
    rows = records.where("id is not null")
    place = F.struct("file_id", "pos")
    best = [F.max_by(F.struct(F.col(f).alias("value"), place.alias("place")), F.when(usable(f), F.col(ORDER))).alias(f"_{f}") for f in FIELDS]
    merged = rows.groupBy("id").agg(F.max_by(place, ORDER).alias("latest"), *best)
    counts = rows.select("id", "file_id", "pos").distinct().groupBy("id").agg(F.count(F.lit(1)).alias("records"))
    filled = sum((F.when(F.col(f"_{f}.place") != F.col("latest"), 1).otherwise(0) for f in FIELDS), F.lit(0))
    return merged.join(counts, "id").select(
        "id", "records", *[F.col(f"_{f}.value").alias(f) for f in FIELDS], *[F.col(f"_{f}.place.file_id").alias(f"{f}_from") for f in FIELDS],
        filled.cast("int").alias("gaps_filled"),
    )


def exercise_golden_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged record of every exercise id in all landed files."""
    t = Tables(spark, tables_dir)
    return merge_versions_by_field(with_source_order(select_as(t.exercise_feed, FEED_COLUMNS), t.landed_files, listed_first=False))


_USABLE_SQL = {
    **{f: f"regexp_matches({f}, '[^\\s\\x{{1C}}-\\x{{1F}}\\x{{0B}}\\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]')" for f in TEXTS},
    **{f: f"len(list_filter({f}, lambda x: x IS NOT NULL)) > 0" for f in LISTS},
    **{f: f"{f} IN {values}" for f, values in ALLOWED.items()},
}
_ORDER_SQL = "ROW(modified_at IS NOT NULL, coalesce(modified_at, TIMESTAMP '1970-01-01'), coalesce(file_path, ''), file_id, pos)"
GOLDEN_SQL = f"""
WITH r AS (SELECT DISTINCT e.*, f.file_path, f.modified_at FROM exercise_feed e
           LEFT JOIN (SELECT DISTINCT file_id, file_path, modified_at FROM landed_files) f USING (file_id) WHERE id IS NOT NULL),
g AS (SELECT id, count(*) AS records, max({_ORDER_SQL}) AS latest,
  {", ".join(f"arg_max(ROW({f}, file_id, {_ORDER_SQL}), {_ORDER_SQL}) FILTER (WHERE {_USABLE_SQL[f]}) AS _{f}" for f in FIELDS)} FROM r GROUP BY id)
SELECT id, records, {", ".join(f"_{f}[1] AS {f}, _{f}[2] AS {f}_from" for f in FIELDS)},
  {" + ".join(f"coalesce(CAST(_{f}[3] <> latest AS INTEGER), 0)" for f in FIELDS)} AS gaps_filled FROM g
"""
