"""A Parquet table kept as numbered versions, with a commit log of applied inputs.

Each commit writes a complete new version folder, then appends its version
number and the ids of the input files it applied to the ``_commits`` log.
Readers take the newest version named in the log, so a job that dies
before appending leaves the previous version current (its half-written
folder is overwritten by the next commit), and a re-run skips files the
log already names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitforge.operators.dedup import keep_last

VERSION_PREFIX = "v="
PART = "key_part"


def try_read(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet data at ``path``, or None when nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


class VersionedTable:
    """Versioned Parquet table at ``path`` with an applied-file commit log."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _log(self) -> DataFrame | None:
        return try_read(self.spark, f"{self.path}/_commits")

    def version(self) -> int:
        log = self._log()
        if log is None:
            return 0
        v = log.agg(F.max("version")).first()[0]
        return int(v) if v is not None else 0

    def current(self) -> DataFrame | None:
        v = self.version()
        return self.spark.read.parquet(f"{self.path}/data/{VERSION_PREFIX}{v}") if v else None

    def applied_files(self) -> DataFrame | None:
        """file_id of every input file applied by a committed version."""
        log = self._log()
        return None if log is None else log.where(F.col("file_id").isNotNull()).select("file_id").distinct()

    def commit(self, df: DataFrame, applied: DataFrame) -> int:
        """Write ``df`` as the next version, then log it with ``applied`` (file_id)."""
        v = self.version() + 1
        df.write.mode("overwrite").parquet(f"{self.path}/data/{VERSION_PREFIX}{v}")
        marker = self.spark.createDataFrame([(None,)], "file_id bigint")
        entries = applied.select(F.col("file_id").cast("bigint")).distinct().unionByName(marker)
        entries.withColumn("version", F.lit(v).cast("bigint")).write.mode("append").parquet(f"{self.path}/_commits")
        return v


class KeyedTable(VersionedTable):
    """A versioned table with one row per key, cut into parts by a hash of the key.

    A merge rewrites only the parts that its rows fall into, so its cost follows the new rows and not the table's size.
    ``parts`` counts for a new table; a stored one keeps its own number. Choose it so that a part fits a few tasks.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], parts: int = 64):
        super().__init__(spark, path)
        self.keys = list(keys)
        log = self._log()
        self.parts = parts if log is None else log.agg(F.max("parts")).first()[0]

    def current(self, parts: Sequence[int] | None = None) -> DataFrame | None:
        """All rows, or those of some parts: each part as its newest version has it."""
        log = self._log()
        if log is None:
            return None
        newest = log.where(F.col(PART).isNotNull()).groupBy(PART).agg(F.max("version")).collect()  # one row per part
        folders = [f"{self.path}/data/{VERSION_PREFIX}{v}/{PART}={part}" for part, v in newest if parts is None or part in parts]
        return self.spark.read.parquet(*folders) if folders else None

    def merge(self, rows: DataFrame, order: Column, applied: DataFrame) -> int:
        """Of stored and new rows of one key keep the last in ``order``; log the version with ``applied`` (file_id)."""
        part = F.pmod(F.xxhash64(*[F.col(f"`{k}`") for k in self.keys]), F.lit(self.parts)).cast("int")
        touched = [r[0] for r in rows.select(part).distinct().collect()]  # one row per part
        stored = self.current(touched)
        merged = keep_last(rows if stored is None else stored.unionByName(rows), self.keys, order)
        v = self.version() + 1
        merged.withColumn(PART, part).repartition(PART).write.mode("overwrite").partitionBy(PART).parquet(f"{self.path}/data/{VERSION_PREFIX}{v}")
        entries = self.spark.createDataFrame([(p,) for p in touched], f"{PART} int")
        entries = entries.unionByName(applied.select(F.col("file_id").cast("bigint")).distinct(), allowMissingColumns=True)
        entries.select("file_id", F.lit(v).cast("bigint").alias("version"), PART, F.lit(self.parts).alias("parts")).write.mode("append").parquet(f"{self.path}/_commits")
        return v


def not_applied(batches: DataFrame, table: VersionedTable) -> DataFrame:
    """Rows of ``batches`` whose file_id no committed version has applied."""
    done = table.applied_files()
    return batches if done is None else batches.join(done, "file_id", "left_anti")
