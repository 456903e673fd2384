"""Jobs for datasets that a team adds itself: described by schema, rules and steps, run as the built-in ones are."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitforge.context import RunContext
from fitforge.functions.text import clean_text
from fitforge.operators.dedup import keep_first
from fitforge.plans.jobs import STAT_NAMES, JobResult, newest_landed
from fitforge.sinks.files import check_format, export, run_folder, write_json_records

PLACE = "_place"
FAILED = "_failed"


@dataclass(frozen=True)
class SourceJob:
    """What a job makes of the newest landed file of one dataset.

    The file is read with ``schema``. Rows that meet every condition in ``rules`` have their ``text_fields`` trimmed and lower-cased
    and go through ``steps``, which add or change columns. The first row of each key stays, in file order; nulls in a key are equal.
    A condition that is null counts as failed.
    """

    folder: str  # of the landing zone
    suffix: str  # .json (one record a line), .csv (with a header) or .parquet
    schema: str
    keys: Sequence[str]
    rules: Mapping[str, str]  # name: SQL condition
    text_fields: Sequence[str] = ()
    steps: Sequence[Callable[[DataFrame], DataFrame]] = ()

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """The rows of a landed file with their place in it."""
        rows = spark.read.schema(self.schema).format(self.suffix.lstrip("."))
        if self.suffix == ".csv":
            rows = rows.options(header=True, escape='"', enforceSchema=False)
        # rows of one split are consecutive in one task, so their ids rise in file order
        place = F.struct("_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("row"))
        return rows.load(path).select("*", place.alias(PLACE))

    def judged(self, rows: DataFrame) -> DataFrame:
        """The rows with the names of the rules that each one fails."""
        failed = [F.when(~F.coalesce(F.expr(rule), F.lit(False)), F.lit(name)) for name, rule in self.rules.items()]
        return rows.withColumn(FAILED, F.array_compact(F.array(*failed)).cast("array<string>"))

    def records(self, judged: DataFrame) -> DataFrame:
        """The cleaned rows, one for each key."""
        rows = judged.where(F.size(FAILED) == 0).drop(FAILED)
        rows = rows.withColumns({c: clean_text(F.col(f"`{c}`")) for c in self.text_fields})
        for step in self.steps:
            rows = step(rows)
        return keep_first(rows, self.keys, F.col(PLACE)).drop(PLACE)

    def refresh(self, spark: SparkSession, listing: DataFrame, landing_root: str, output_dir: str,
                ctx: RunContext | None = None, output_format: str = "both") -> JobResult:
        """Write the records of the newest landed file, its rejected rows with their reasons, and the run's statistics."""
        check_format(output_format)
        ctx = ctx or RunContext()
        file = newest_landed(listing, self.folder, self.suffix)
        judged = self.judged(self.read(spark, f"{landing_root.rstrip('/')}/{file['file_path']}"))
        total, valid = judged.agg(F.count("*"), F.count_if(F.size(FAILED) == 0)).first()
        records = self.records(judged).persist()
        try:
            stats = dict(zip(STAT_NAMES, (total, valid, total - valid, valid - records.count(), len(self.text_fields))))
            metadata = spark.createDataFrame([(*stats.values(), ctx.processed_at)], [*stats, "processed_at"])
            paths = export(records, metadata, output_dir, ctx, output_format)
        finally:
            records.unpersist()
        paths["rejected"] = f"{run_folder(output_dir, ctx)}/rejected_json"
        write_json_records(judged.where(F.size(FAILED) > 0).drop(PLACE).withColumnRenamed(FAILED, "reasons"), paths["rejected"])
        stored = spark.read.schema(records.schema).json(paths["json"]) if "json" in paths else None
        return JobResult({**stats, "input_file": file["file_path"]}, paths, stored, metadata)
