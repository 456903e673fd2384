"""Benchmark passages inside documents, found by SimHash fingerprints of item-sized windows.

Only windows that share a five-word shingle with some item can be similar to one, so those are
fingerprinted. Fingerprints are compared through blocks of bits: two that differ in at most
``RADIUS`` bits have a block that differs in one bit at most, so every such pair meets. The
weighted shingle similarity of window and item decides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitforge.session import ensure_checkpoint_dir, work_dir

SHINGLE_WORDS = 5
SIMILAR = 0.75
BLOCKS = 8  # of 8 bits each
RADIUS = 2 * BLOCKS - 1
BROADCAST_ROWS = 4_000_000  # shingles of items that are looked up at a time, under 200 MB; further ones take another pass over the texts


def benchmark_passages(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """(doc_id, item_id, start_word, n_words, similarity): windows of documents that repeat an item.

    Words are compared in lower case. A window has as many words as the item, or is the whole document if that is
    shorter, so passages cut off at an edge of a document are found too; similarity is the number of
    common shingles over that of all, each counted as often as it occurs. It is at least 0.75. Items of fewer
    than five words match nothing. Null and empty texts and rows without an id give no row; rows that share an id are searched
    each. A passage that repeats gives a row per place.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    folder = work_dir(spark, "passages")
    listed = items.select(F.col(item_id).cast("long").alias("item_id"), _words(F.col(item_text)).alias("words")).where(F.size("words") >= SHINGLE_WORDS)
    places = listed.select(F.size("words").alias("n_words"), F.posexplode(_shingles("words")).alias("offset", "shingle")).distinct()
    # both small tables are stored, so that joins are planned by their true sizes
    places.write.parquet(f"{folder}/places")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).where("doc_id is not null")
    anchors = texts.select("doc_id", _words(F.col("text")).alias("words")).select("doc_id", "words", F.posexplode(_shingles("words")).alias("at", "shingle"))
    # windows are cut where they are found, so no other part of a text is moved; one that would reach past an edge moves inside
    start = F.greatest(F.lit(0), F.least(F.col("at") - F.col("offset"), F.size("words") - F.col("n_words")))
    stored = spark.read.parquet(f"{folder}/places")
    # anchors carry their document's words, so they must not be shuffled: the places are broadcast, in parts if there are very many
    parts = max(1, -(-stored.count() // BROADCAST_ROWS))
    found = [
        anchors.join(F.broadcast(stored.where(F.pmod("shingle", F.lit(parts)) == part)), "shingle")
        .select("doc_id", start.alias("start_word"), "n_words", F.slice("words", start + 1, F.col("n_words")).alias("window"))
        for part in range(parts)
    ]
    windows = reduce(DataFrame.unionByName, found).distinct()
    windows.write.parquet(f"{folder}/windows")
    cut = spark.read.parquet(f"{folder}/windows").withColumn("print", _fingerprint("window"))
    indexed = listed.withColumn("item_print", _fingerprint("words")).select(
        "item_id", "words", "item_print", F.size("words").alias("n_words"), F.posexplode(_blocks("item_print")).alias("block", "bits")
    )
    near = indexed.select("*", F.explode(F.expr("concat(array(bits), transform(sequence(0, 7), b -> bits ^ shiftleft(1L, b)))")).alias("key"))
    candidates = (
        cut.select("*", F.posexplode(_blocks("print")).alias("block", "key"))
        .join(near, ["n_words", "block", "key"])
        .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
        .dropDuplicates(["doc_id", "item_id", "start_word", "window"])
    )
    return (
        candidates.select("doc_id", "item_id", "start_word", F.size("window").alias("n_words"), _shingles("window").alias("a"), _shingles("words").alias("b"))
        .withColumn("common", F.expr("aggregate(array_distinct(a), 0, (n, s) -> n + least(size(filter(a, x -> x = s)), size(filter(b, x -> x = s))))"))
        .withColumn("similarity", F.col("common") / (F.size("a") + F.size("b") - F.col("common")))
        .where(F.col("similarity") >= SIMILAR)
        .select("doc_id", "item_id", "start_word", "n_words", "similarity")
    )


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of the ``benchmark`` table in the whole ``documents`` table."""
    return benchmark_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda x: x != "")


def _shingles(words: str) -> Column:
    """Hashes of all runs of five words."""
    run = ", ".join(f"{words}[i + {k}]" for k in range(SHINGLE_WORDS))
    last = f"size({words}) - {SHINGLE_WORDS}"
    return F.expr(f"if({last} >= 0, transform(sequence(0, {last}), i -> xxhash64({run})), array())")


def _fingerprint(words: str) -> Column:
    """SimHash: each bit as in the hashes of most words."""
    ones = f"size(filter({words}, w -> shiftright(xxhash64(w), b) & 1 = 1))"
    return F.expr(f"aggregate(sequence(0, 63), 0L, (bits, b) -> bits | if(2 * {ones} > size({words}), shiftleft(1L, b), 0L))")


def _blocks(fingerprint: str) -> Column:
    return F.expr(f"transform(sequence(0, {BLOCKS - 1}), i -> shiftrightunsigned({fingerprint}, 8 * i) & 255L)")
