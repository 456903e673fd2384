"""Which fields and JSON types landed records hold, and since when: notices when a source changes its layout."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitforge.sources.landing import distinct_files

INVALID = "invalid"  # type of a text that is no JSON value; its field is empty


def layout_changes(records: DataFrame, text: str, listing: DataFrame) -> DataFrame:
    """(field, type, records, first_seen, last_seen) for JSON records in column ``text``, with their file_id.

    No layout is assumed. A field is the path from the record: ``a.b`` is member b of object a, ``a[]`` an element of list a. ``records``
    counts those in which it has the type at least once; the times are those of their files, null if no listing names one.
    """
    files = distinct_files(listing).select("file_id", "modified_at")
    found = records.select("file_id", F.col(text).alias("text")).mapInArrow(_field_types, "file_id long, field string, type string, records long")
    return (
        found.groupBy("file_id", "field", "type").agg(F.sum("records").alias("records"))
        .join(files, "file_id", "left")
        .groupBy("field", "type")
        .agg(F.sum("records").alias("records"), F.min("modified_at").alias("first_seen"), F.max("modified_at").alias("last_seen"))
    )


def _field_types(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records per file, field and type, counted within a batch."""
    for batch in batches:
        counts = Counter()
        for file_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if text is not None:
                counts.update((file_id, *found) for found in types_in(text))
        rows = [(*key, n) for key, n in counts.items()]
        columns = list(zip(*rows)) or [()] * 4
        kinds = (pa.int64(), pa.string(), pa.string(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["file_id", "field", "type", "records"])


def types_in(text: str) -> set[tuple[str, str]]:
    """All (field, type) pairs of one record, at any depth."""
    try:
        waiting = [("", json.loads(text))]
    except ValueError:
        return {("", INVALID)}
    found = set()
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, dict):
            below = [(f"{path}.{name}" if path else name, x) for name, x in value.items()]
        else:
            below = [(f"{path}[]", x) for x in value] if isinstance(value, list) else []
        found.update((name, _type(x)) for name, x in below)
        waiting += [(name, x) for name, x in below if isinstance(x, (dict, list))]
    return found


def _type(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    return {str: "string", dict: "object", list: "array"}.get(type(value), "number")
