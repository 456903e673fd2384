"""From raw documents to token ids: the stages that prepare a corpus for training a language model.

Each stage takes the documents that the one before has kept. ``run`` writes every result as Parquet into the
session's shared folder and reads it again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitforge.llm import leaks, lines, minhash, pieces, toxicity
from fitforge.session import work_dir


def without_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity threshold."""
    return toxicity.drop_toxic(docs, toxicity.fit_on_tables(spark, docs, sf_dir))


def without_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that a large share of their source repeats. Copies stay whole for the next stage."""
    rows = docs.select(F.struct(*docs.columns).alias("doc"))
    cut = lines.drop_boilerplate(rows, F.col("doc.source"), F.split("doc.text", "\n"), spare_copies=True)
    text = F.array_join("kept_lines", "\n")
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return cut.select(*[F.when(F.col("n_removed") > 0, changed[c]).otherwise(F.col(f"doc.{c}")).alias(c) if c in changed else F.col(f"doc.{c}") for c in docs.columns])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id. Repeated rows count as copies."""
    kept = minhash.near_duplicates(docs).where("kept and doc_id is not null").select("doc_id").distinct()
    left = docs.join(kept, "doc_id", "left_semi").unionByName(docs.where("doc_id is null"))
    whole = left.select(F.struct(*docs.columns).alias("row"), "doc_id", F.xxhash64("text").alias("hash"))
    return whole.dropDuplicates(["doc_id", "hash"]).select("row.*")


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no item of the benchmark."""
    found = f"{work_dir(spark, 'leaks')}/documents"
    key = F.xxhash64("doc_id", "text")  # also names documents without an id
    searched = docs.select(key.alias("key"), "text")
    leaks.benchmark_passages(searched, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), "key").select("doc_id").distinct().write.parquet(found)
    return docs.join(spark.read.parquet(found).select(F.col("doc_id").alias("_key")), key == F.col("_key"), "left_anti").select(docs.columns)


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, and the text they decode to."""
    return pieces.token_ids(docs)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line dedup", without_boilerplate_lines),
    ("near-duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_passages),
    ("token ids", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
