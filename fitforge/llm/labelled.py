"""Bounded samples of labelled documents for fitting text classifiers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_BYTES = 64 << 20  # of all texts together


def fold(id_col: str, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int) -> pa.Table:
    """(text, label) of the ``labelled_rows``, in a fixed pseudo-random order."""
    return labelled_rows(docs, labels, per_class).orderBy("place", "doc_id").select("text", "label").toArrow()


def labelled_rows(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """(place, doc_id, text, label) of at most ``per_class`` documents of each class; ``place`` and ``doc_id`` give a fixed pseudo-random order.

    ``docs`` has doc_id and text, ``labels`` has doc_id and a 0/1 label. Only ids and sizes are compared at first, so
    the texts are read once, for the chosen ids. The sample ends where its texts would take more than ``SAMPLE_BYTES``, which
    bounds its memory whatever their lengths; rows with a null id, label or text are left out.
    """
    order = F.xxhash64("doc_id"), F.col("doc_id")
    ids = labels.where("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.max("label").alias("label"))
    chosen = [r for value in (0, 1) for r in ids.where(F.col("label") == value).orderBy(*order).limit(per_class).collect()]
    table = lambda rows: F.broadcast(docs.sparkSession.createDataFrame([(r["doc_id"], int(r["label"])) for r in rows], "doc_id long, label int"))
    sizes = docs.where("text is not null").join(table(chosen), "doc_id").groupBy("doc_id").agg(F.first("label").alias("label"), F.max(F.octet_length("text")).alias("size"))
    few, total = [], 0
    for row in sizes.orderBy(*order).collect():
        total += row["size"]
        if total > SAMPLE_BYTES:
            break
        few.append(row)
    return docs.join(table(few), "doc_id").where("text is not null").dropDuplicates(["doc_id"]).select(order[0].alias("place"), "doc_id", "text", "label")
