"""Exercise records: the feed table and raw JSON envelopes.

An envelope file is one JSON document ``{"metadata": {...}, "exercises": [...]}``.
It is always read with an explicit schema: a field holding a value of the
wrong type becomes null on its own while the other fields of the record are
kept (schema inference would instead turn the whole column into text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()
_L = T.ArrayType(T.StringType())

RECORD_FIELDS = (
    ("id", _S), ("name", _S), ("level", _S), ("category", _S), ("equipment", _S),
    ("primaryMuscles", _L), ("secondaryMuscles", _L), ("instructions", _L), ("images", _L),
    ("force", _S), ("mechanic", _S),
)
RECORD_SCHEMA = T.StructType([T.StructField(n, t) for n, t in RECORD_FIELDS])
RECORD_COLUMNS = [n for n, _ in RECORD_FIELDS]
FEED_COLUMNS = ["file_id", "pos", *RECORD_COLUMNS]

CATEGORIES_SCHEMA = T.StructType([
    T.StructField("bodyParts", _L), T.StructField("equipment", _L), T.StructField("targets", _L),
])
METADATA_SCHEMA = T.StructType([
    T.StructField("source", _S), T.StructField("url", _S),
    T.StructField("total_exercises", T.IntegerType()),
    T.StructField("categories", CATEGORIES_SCHEMA),
    T.StructField("scraped_at", _S),
])
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("metadata", METADATA_SCHEMA),
    T.StructField("exercises", T.ArrayType(RECORD_SCHEMA)),
])


def read_envelopes(spark: SparkSession, path: str) -> DataFrame:
    """Read envelope files: one row per record with ``pos`` and the file's metadata.

    Columns: file_path, pos, the record fields, metadata.  A missing
    ``exercises`` array gives no rows; a missing ``metadata`` gives null.
    Each file is one task (a JSON document cannot be split), so scale comes
    from many files; callers repartition after the explode when files are big.
    """
    raw = (spark.read.schema(ENVELOPE_SCHEMA).option("multiLine", True)
           .option("mode", "PERMISSIVE").json(path)
           .select(F.col("_metadata.file_path").alias("file_path"), "metadata", "exercises"))
    return raw.select("file_path", "metadata",
                      F.posexplode(F.coalesce("exercises", F.array().cast(T.ArrayType(RECORD_SCHEMA))))
                      .alias("pos", "e")) \
        .select("file_path", "pos", *[F.col(f"e.{c}").alias(c) for c in RECORD_COLUMNS], "metadata")


def envelope_metadata(spark: SparkSession, path: str) -> DataFrame:
    """The metadata document of each envelope file (one row per file)."""
    return (spark.read.schema(ENVELOPE_SCHEMA).option("multiLine", True).json(path)
            .select(F.col("_metadata.file_path").alias("file_path"), "metadata"))
