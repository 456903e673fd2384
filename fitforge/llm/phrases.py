"""Collocations: phrases whose words stand together far more often than apart.

Two passes over the texts. The first keeps Misra-Gries summaries of hashed phrases: phrases are dealt into partitions, and each
partition's summary has more counters than its mass divided by the least frequency sought, so no phrase that reaches it can be lost.
Summaries of parts of the data can be merged in any order. The second pass counts the surviving phrases exactly, as text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitforge.llm.words import BASE, mix, ragged, span_hashes, text_chunks
from fitforge.session import ensure_checkpoint_dir, work_dir

PARTITION_BYTES = 1 << 26  # of text per partition of phrases; its counters take a few times less memory
BUFFER = 1 << 22  # phrases that a task gathers before it passes their counts on
PARTS = 64  # in which the phrases of a language are ranked before its best ones are chosen
FILTER_BITS = 1 << 28  # largest filter of surviving phrases, which every worker holds; phrases let through by mistake are counted too

_BREAKS = np.isin(np.arange(256), [*b".,;:!?\n\v\f\r"])
_BLANKS = np.isin(np.arange(256), [*b" \t"])


def collocations(docs: DataFrame, lang: Column, text: Column, least: int = 10, longest: int = 3, top: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the best ``top`` phrases of 2 to ``longest`` words per language.

    Texts are split into pieces at ``.,;:!?`` and line ends, and pieces into words at spaces and tabs; A-Z count as a-z. a is how often the
    phrase occurs inside pieces, at least ``least``. Cut in two, its parts occur l and r times, and its score is 1,000,000 a^2 / (l r),
    rounded down, at the cut where that is lowest. A phrase inside a longer one that is at least half as frequent is left out.
    n counts all words of the language. Ties go to the more frequent phrase, then to the first in byte order.

    A null language counts as ``und``, a null text as empty; repeated rows count again. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    rows = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), text.cast("string").alias("text")).where("text is not null")
    folder = f"{work_dir(spark, 'phrases')}/counts"
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    survivors = spark.sparkContext.broadcast(frequent_phrases(rows, size, least, longest))
    counted = rows.mapInArrow(lambda batches: _count_phrases(batches, survivors.value, longest), "lang string, phrase string, words int, f long")
    counted.groupBy("lang", "phrase", "words").agg(F.sum("f").alias("f")).where(f"words = 1 OR f >= {int(least)}").write.parquet(folder)
    survivors.destroy()
    return _ranked(spark.read.parquet(folder), longest, top)


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collocations of the whole ``documents`` table."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"), F.col("lang"), F.col("text"))


def frequent_phrases(rows: DataFrame, size: int, least: int, longest: int) -> np.ndarray:
    """A filter with a bit set for every phrase that occurs ``least`` times or more; one row of bytes per partition of phrases."""
    partitions = max(rows.sparkSession.sparkContext.defaultParallelism, -(-size // PARTITION_BYTES))
    bits = 1 << max(10, (min(FILTER_BITS, 4 * size) // partitions).bit_length() - 1)
    parts = rows.mapInArrow(lambda batches: _summaries(batches, partitions, longest), "part int, mass long, keys binary, counts binary")
    # the masses of a partition come first, so its capacity is known before any of its counts arrives
    dealt = parts.repartition(partitions, "part").sortWithinPartitions("part", F.col("keys").isNotNull())
    found = np.zeros((partitions, bits // 8), np.uint8)
    for row in dealt.mapInArrow(lambda batches: _merge_summaries(batches, least, bits), "part int, bits binary").collect():  # FILTER_BITS at most
        found[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return found


def _phrases(batch: pa.RecordBatch, longest: int) -> Iterator[tuple]:
    """Per chunk of texts: (bytes, word starts, word ends, language number per word, hashes of phrases by length, where such a phrase exists)."""
    langs = batch.column("lang").dictionary_encode()
    salts = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in langs.dictionary.to_pylist()], np.uint64)
    codes = langs.indices.to_numpy(zero_copy_only=False)
    for first, offsets, data in text_chunks(batch.column("text")):
        data = data + (((data >= 65) & (data <= 90)).astype(np.uint8) << 5)
        breaks = _BREAKS[data]
        inside = ~(breaks | _BLANKS[data])
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        begins, finishes = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1] | edge[1:-1]
        finishes[:-1] &= ~inside[1:] | edge[1:-1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
        if not len(starts):
            continue
        document = np.searchsorted(offsets, starts, side="right") - 1
        piece = np.cumsum(breaks)[starts] + document  # grows at every break and every new document
        code = codes[first + document]
        words = span_hashes(data, starts, ends)
        hashes, whole = [words ^ salts[code]], [np.ones(len(words), bool)]
        for more in range(1, longest):
            longer = np.zeros(len(words), np.uint64)
            longer[:-more] = mix(hashes[-1][:-more] * BASE + words[more:])
            together = np.zeros(len(words), bool)
            together[:-more] = piece[more:] == piece[:-more]
            hashes.append(longer)
            whole.append(together)
        yield data, starts, ends, code, langs.dictionary, hashes, whole


def _place(hashes: np.ndarray, partitions: int) -> tuple[np.ndarray, np.ndarray]:
    """(partition, key in it) of a phrase. Phrases that share both are counted as one at first, which loses none."""
    return (hashes >> np.uint64(32)) % np.uint64(partitions), hashes.astype(np.uint32)


def _summaries(batches: Iterator[pa.RecordBatch], partitions: int, longest: int) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases in each partition, and their sum in a row of its own."""
    held, size = [], 0

    def flush() -> pa.RecordBatch:
        hashes, counts = np.unique(np.concatenate(held), return_counts=True)
        parts, keys = _place(hashes, partitions)
        order = np.argsort(parts, kind="stable")
        parts, keys, counts = parts[order], keys[order], counts[order].astype(np.uint32)
        edges = np.flatnonzero(np.append(True, parts[1:] != parts[:-1]))
        spans = list(zip(edges.tolist(), [*edges[1:].tolist(), len(parts)]))
        number = pa.array(np.tile(parts[edges], 2).astype(np.int32))
        mass = pa.array([int(counts[a:b].sum()) for a, b in spans] + [None] * len(spans), pa.int64())
        payload = [pa.array([None] * len(spans) + [x[a:b].tobytes() for a, b in spans], pa.binary()) for x in (keys, counts)]
        return pa.RecordBatch.from_arrays([number, mass, *payload], names=["part", "mass", "keys", "counts"])

    for batch in batches:
        for *_, hashes, whole in _phrases(batch, longest):
            held += [h[w] for h, w in zip(hashes[1:], whole[1:])]
            size += sum(map(len, held[-longest + 1 :]))
            if size >= BUFFER:
                yield flush()
                held, size = [], 0
    if size:
        yield flush()


class Summary:
    """A Misra-Gries summary: whatever occurs more than mass / ``capacity`` times is still in it, in whatever order counts came."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0
        self.taken = 0  # at most so many are missing from any count

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        self.size += len(keys)
        if self.size > max(len(self.keys), 1 << 20):
            self.merge()

    def merge(self) -> None:
        keys = np.concatenate([self.keys, *(k for k, _ in self.waiting)])
        counts = np.concatenate([self.counts, *(c for _, c in self.waiting)])
        self.waiting, self.size = [], 0
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
        self.keys, self.counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts
        if len(self.keys) > self.capacity:
            cut = np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1]
            left = self.counts > cut
            self.keys, self.counts, self.taken = self.keys[left], self.counts[left] - cut, self.taken + int(cut)

    def reaching(self, least: int) -> np.ndarray:
        """The keys that may occur ``least`` times."""
        self.merge()
        return self.keys[self.counts + self.taken >= least]


def _merge_summaries(batches: Iterator[pa.RecordBatch], least: int, bits: int) -> Iterator[pa.RecordBatch]:
    """One summary per partition, returned as a filter of the phrases that may be frequent."""
    part, mass, summary = None, 0, None

    def result() -> pa.RecordBatch:
        found = np.zeros(bits, bool)
        found[summary.reaching(least) & np.uint32(bits - 1)] = True
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(found, bitorder="little").tobytes()], pa.binary())], names=["part", "bits"])

    for batch in batches:
        for row in zip(*(column for column in batch.columns)):
            number = row[0].as_py()
            if number != part:
                if part is not None:
                    yield result()
                part, mass, summary = number, 0, None
            if row[1].is_valid:
                mass += row[1].as_py()
                continue
            summary = summary or Summary(mass // least + 1)
            summary.add(np.frombuffer(row[2].as_buffer(), np.uint32).copy(), np.frombuffer(row[3].as_buffer(), np.uint32).astype(np.int64))
    if part is not None:
        yield result()


def _count_phrases(batches: Iterator[pa.RecordBatch], survivors: np.ndarray, longest: int) -> Iterator[pa.RecordBatch]:
    """(lang, phrase, words, f) for all single words and all phrases that pass the filter."""
    bits = survivors.shape[1] * 8
    for batch in batches:
        for data, starts, ends, code, langs, hashes, whole in _phrases(batch, longest):
            # the words with one space after each
            sizes = ends - starts + 1
            spaced = np.append(data, np.uint8(32))[ragged(starts, sizes)]
            after = np.cumsum(sizes)
            spaced[after - 1] = 32
            for words, (hashed, exists) in enumerate(zip(hashes, whole), 1):
                at = np.flatnonzero(exists)
                if words > 1:
                    part, key = _place(hashed[at], len(survivors))
                    key &= np.uint32(bits - 1)
                    at = at[(survivors[part, key >> np.uint32(3)] >> (key & np.uint32(7)).astype(np.uint8)) & 1 == 1]
                if not len(at):
                    continue
                _, first, counts = np.unique(hashed[at], return_index=True, return_counts=True)
                at = at[first]
                begins = after[at] - sizes[at]
                lengths = after[at + words - 1] - 1 - begins
                offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                phrases = pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(spaced[ragged(begins, lengths)]))
                yield pa.RecordBatch.from_arrays(
                    [langs.take(pa.array(code[at])), phrases, pa.array(np.full(len(at), words, np.int32)), pa.array(counts)], names=["lang", "phrase", "words", "f"]
                )


def _ranked(counts: DataFrame, longest: int, top: int) -> DataFrame:
    """The result from exact counts of all words and frequent phrases."""
    totals = counts.where("words = 1").groupBy("lang").agg(F.sum("f").alias("n"))
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("f").alias("a"))
    split = phrases.where("words > 2").withColumn("w", F.split("phrase", " "))
    inner = "flatten(transform(sequence(2, words - 1), k -> transform(sequence(1, words - k + 1), i -> array_join(slice(w, i, k), ' '))))"
    longer = split.select("lang", F.explode(F.array_distinct(F.expr(inner))).alias("phrase"), F.col("a").alias("longer")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    left = phrases.join(longer, ["lang", "phrase"], "left").where("longer IS NULL OR 100 * longer < 50 * a") if longest > 2 else phrases
    cuts = left.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
    known = lambda part, count: counts.select("lang", F.col("phrase").alias(part), F.col("f").alias(count))
    scored = (
        cuts.withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
        .join(known("first", "l"), ["lang", "first"])
        .join(known("rest", "r"), ["lang", "rest"])
        .withColumn("score", F.expr("1000000 * (CAST(a AS DECIMAL(16, 0)) * a) div (CAST(l AS DECIMAL(18, 0)) * r)"))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    order = F.desc("cut.score"), F.desc("a"), "phrase"
    # ranked in parts first, so that no task sorts all phrases of a language
    parts = scored.withColumn("part", F.pmod(F.hash("phrase"), F.lit(PARTS)))
    first = parts.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    best = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
