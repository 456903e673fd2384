"""Exercise envelopes read as text: large files by many tasks, and damaged files up to the damage.

A JSON reader needs a whole document, so one task reads each file and a broken file is lost. Here Spark splits files at every ``{``.
Whether a record begins there can be told on the spot: inside a text value quotes are escaped, so a plain quote after the bracket
either opens a field name or closes a text that ends with the bracket, and then no name follows. No task needs to know how many
brackets the tasks before it saw.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fitforge.session import work_dir
from fitforge.sources.exercises import RECORD_SCHEMA

BORDER = "{"
_FIELD_NAME = re.compile(r'\s*"(?!\s*[,:}\]])')  # a quote that closes a text is followed by one of these signs
_RECORDS_BEGIN = re.compile(r'"exercises"\s*:\s*\[\s*$')

_PIECE = pa.schema([("file_path", pa.string()), ("block", pa.int64()), ("part", pa.int64()), ("record", pa.string())])


def envelope_record_texts(spark: SparkSession, path: str) -> DataFrame:
    """(file_path, place, record): each record's text with what follows it up to the next record, for all files under ``path``.

    Files hold ``{"metadata": ..., "exercises": [...]}``, with the metadata first and shorter than one split. Records are flat objects.
    ``place`` counts them from 0; the row with place -1 holds the text before them.
    """
    lines = spark.read.option("lineSep", BORDER).option("recursiveFileLookup", True).text(path)
    pieces = lines.select("_metadata.file_path", F.col("_metadata.file_block_start").alias("block"), "value").mapInArrow(
        _records, "file_path string, block long, part long, record string"
    )
    folder = f"{work_dir(spark, 'envelopes')}/pieces"
    pieces.write.parquet(folder, compression="zstd")
    pieces = spark.read.parquet(folder)
    # records are numbered within their split; the number in the splits before comes from a table with one row per split
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = pieces.groupBy("file_path", "block").agg(F.max("part").alias("last"))
    splits = splits.select("file_path", "block", "last", F.coalesce(F.sum(F.col("last") + 1).over(earlier), F.lit(0)).alias("before"))
    placed = pieces.join(F.broadcast(splits), ["file_path", "block"]).withColumn("place", F.col("before") + F.col("part"))
    # only a split's last record may go on in the next splits, where its text comes before the first record; there are few such rows
    goes_on = (F.col("part") < 0) & (F.col("block") > 0)
    rest = placed.where(goes_on).groupBy("file_path", "place").agg(F.array_join(F.sort_array(F.collect_list(F.struct("block", "record")))["record"], "").alias("rest"))
    begun = placed.where(~goes_on)
    last = begun.where("part = last").join(rest, ["file_path", "place"], "left")
    last = last.select("file_path", "place", F.concat("record", F.coalesce("rest", F.lit(""))).alias("record"))
    return begun.where("part < last").select("file_path", "place", "record").unionByName(last)


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the pieces that belong to one record; text before a split's first record is part -1. Pieces come in file order."""
    split, part, held, begun, done = None, -1, [], True, []

    def close() -> None:
        if held:
            done.append((*split, part, "".join(held)))
            held.clear()

    for batch in batches:
        for path, block, value in zip(*(column.to_pylist() for column in batch.columns)):
            border = BORDER
            if (path, block) != split:
                close()
                split, part, begun = (path, block), -1, block > 0
                border = BORDER if begun else ""  # nothing stands before a file's first piece
            if begun and _FIELD_NAME.match(value):
                close()
                part += 1
            held.append(border + value)
            begun = begun or bool(_RECORDS_BEGIN.search(value))
        yield pa.RecordBatch.from_pylist([dict(zip(_PIECE.names, row)) for row in done], schema=_PIECE)
        done.clear()
    close()
    yield pa.RecordBatch.from_pylist([dict(zip(_PIECE.names, row)) for row in done], schema=_PIECE)


def recover_envelopes(spark: SparkSession, path: str, quarantine: str, schema: T.StructType = RECORD_SCHEMA) -> DataFrame:
    """Every complete record of the files under ``path``: file_path, place, the fields of ``schema`` and ``complete``.

    ``complete`` tells whether the record's file is whole. Text that is no complete record, such as the rest of a download that
    broke off, is added to the Parquet table ``quarantine`` as (file_path, place, text); a damaged record stops no other.
    """
    folder = f"{work_dir(spark, 'envelopes')}/records"
    texts = envelope_record_texts(spark, path)
    # the bracket that closes a record, without the comma or the end of the document behind it
    own = F.regexp_replace("record", r"\}\s*(,|\]\s*\}?)?\s*$", "}")
    ends = F.col("record").rlike(r"\}\s*\]\s*\}\s*$") | ((F.col("place") < 0) & F.col("record").rlike(r'"exercises"\s*:\s*\[\s*\]\s*\}\s*$'))
    sound = (F.col("place") < 0) | F.try_parse_json(own).isNotNull()
    texts.select("file_path", "place", "record", ends.alias("ends"), sound.alias("sound")).write.parquet(folder, compression="zstd")
    read = spark.read.parquet(folder)
    files = read.groupBy("file_path").agg(
        F.max("place").alias("last"), (F.max_by("ends", "place") & F.bool_and("sound")).alias("complete")
    )
    joined = read.join(F.broadcast(files), "file_path")  # one row per file, so that no text is shuffled
    # a file without any record is broken off before the first, unless its list is closed
    broken = joined.where("NOT sound OR (last < 0 AND NOT complete)")
    broken.select("file_path", "place", F.col("record").alias("text")).write.mode("append").parquet(quarantine)
    found = joined.where("place >= 0 AND sound").select("file_path", "place", F.from_json(own, schema).alias("r"), "complete")
    return found.select("file_path", "place", "r.*", "complete")
