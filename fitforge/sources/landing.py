"""The landing-zone listing: which files landed, where, and in what order.

A listing may name a file several times (it was seen by several listings);
those rows are copies, so one row per ``file_id`` is kept.  Files belong to
a registered dataset when their folder is ``landing/<slug>`` or
``landing/kaggle/<slug>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


LANDING_PREFIX = "landing/"
KAGGLE_PREFIX = "landing/kaggle/"
TMP_PREFIX = "landing/tmp/"
LOCK_PREFIX = ".~lock."


def distinct_files(listing: DataFrame) -> DataFrame:
    """One row per file_id; repeated listing rows are copies of each other."""
    return listing.dropDuplicates(["file_id"])


def file_name(path: Column) -> Column:
    """Part of the path after the last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def folder(path: Column) -> Column:
    """Part of the path before the last '/' ('' when there is none)."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def with_dataset(files: DataFrame, datasets: DataFrame) -> DataFrame:
    """Add ``dataset_id`` and ``file_format`` of the dataset whose folder holds the file.

    Spark broadcasts the dataset registry if its size allows.
    """
    fold = folder(F.col("file_path"))
    cands = F.array(
        F.when(fold.startswith(LANDING_PREFIX), F.substring(fold, len(LANDING_PREFIX) + 1, 1 << 30)),
        F.when(fold.startswith(KAGGLE_PREFIX), F.substring(fold, len(KAGGLE_PREFIX) + 1, 1 << 30)),
    )
    reg = datasets.select(F.col("slug").alias("_slug"), "dataset_id", "file_format")
    keyed = files.withColumn("_slugs", F.array_distinct(F.filter(cands, lambda x: x.isNotNull())))
    exploded = keyed.select("file_id", F.explode("_slugs").alias("_slug"))
    matched = (exploded.join(reg, "_slug")
               .groupBy("file_id")
               .agg(F.min_by(F.struct("dataset_id", "file_format"), "dataset_id").alias("_ds")))
    return (keyed.drop("_slugs")
            .join(matched, "file_id", "left")
            .withColumn("dataset_id", F.col("_ds.dataset_id"))
            .withColumn("file_format", F.col("_ds.file_format"))
            .drop("_ds"))


def file_status(path: Column, dataset_id: Column, file_format: Column) -> Column:
    """Classify a landed file; the first rule that applies wins."""
    name = file_name(path)
    return (F.when(path.startswith(TMP_PREFIX), F.lit("partial_upload"))
            .when(dataset_id.isNull(), F.lit("unknown_location"))
            .when(name.startswith(LOCK_PREFIX), F.lit("lock_file"))
            .when(~name.endswith(F.concat(F.lit("."), file_format)), F.lit("unsupported_format"))
            .otherwise(F.lit("ok")))


def classify_files(listing: DataFrame, datasets: DataFrame) -> DataFrame:
    """One row per distinct file: its dataset, status and number of listings."""
    counts = listing.groupBy("file_id").agg(
        F.first("file_path").alias("file_path"), F.count(F.lit(1)).alias("listings"))
    files = with_dataset(counts, datasets)
    return files.select(
        "file_id", "file_path", "dataset_id",
        file_status(F.col("file_path"), F.col("dataset_id"), F.col("file_format")).alias("status"),
        "listings")


def source_order(listed_first: bool = True) -> Column:
    """Order key of a landed row: file modified_at, file_path, file_id, position.

    Expects columns ``modified_at``, ``file_path`` (null for unlisted files),
    ``file_id`` and ``_pos`` (the row's position within its file).  With
    ``listed_first`` unlisted files sort after all listed ones; otherwise
    before them.
    """
    unlisted = F.col("file_path").isNull()
    flag = unlisted if listed_first else ~unlisted
    return F.struct(flag.alias("u"), F.col("modified_at").alias("m"), F.col("file_path").alias("p"),
                    F.col("file_id").alias("f"), F.col("_pos").alias("r"))


def newest_file(listing: DataFrame, prefix: str, suffix: str) -> DataFrame:
    """The newest file of a dataset folder: greatest modified_at, then path, then id.

    Returns at most one row (file_id, file_path, modified_at).
    """
    files = distinct_files(listing).where(
        F.col("file_path").startswith(prefix) & F.col("file_path").endswith(suffix))
    return files.agg(F.max_by(F.struct("file_id", "file_path", "modified_at"),
                              F.struct("modified_at", "file_path", "file_id")).alias("f")) \
        .where(F.col("f").isNotNull()).select("f.*")
