"""Removal of passages that stand earlier in the corpus, by relative Lempel-Ziv parsing.

Every document is parsed into factors that copy earlier text, of the same or another document. The
index of earlier text consists of reference blocks: stretches of windows whose smallest six-word hash is the
same. Equal passages have equal blocks wherever they stand, so one shuffle by that hash brings a document's
blocks together with all reference blocks they could copy. Each window start is looked up, also at
the borders of factors, so a factor may begin and end anywhere inside a block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitforge.llm.words import hashed_words, mix, window_hashes

FACTOR_WORDS = 20  # shortest copy that counts
SEED_WORDS = 6
HASH_BYTES = 6  # of a window inside its block, besides the block's own 64-bit hash


def copied_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, version, start, windows): runs of ``windows`` 20-word windows from word ``start`` on that stand earlier.

    Earlier means in a document with a smaller id, or in the same document further ahead. The words
    ``start`` to ``start + windows + 18`` are copies. ``version`` is a hash of the text: it tells apart rows that share an id,
    whose equal windows at equal places are not earlier than one another. Rows without an id are not compared.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    blocks = rows.where("doc_id is not null and text is not null").withColumn("version", F.hash("text")).mapInArrow(_blocks, _BLOCK)
    return blocks.repartition("key").sortWithinPartitions("key", "doc_id", "start").mapInArrow(_parse, _SPAN)


def drop_copied_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for every row: ``kept`` has the remaining words joined by one space.

    Null, empty and blank texts have no words. Texts shorter than 20 words lose nothing, and so do rows without an id.
    """
    return _without_spans(docs, id_col, text_col, "kept string", lambda kept: kept.decode())


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``documents`` table without copied passages, the remaining text as a digest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return _without_spans(docs, "doc_id", "text", "kept_sha256 string", lambda kept: hashlib.sha256(kept).hexdigest())


def _without_spans(docs: DataFrame, id_col: str, text_col: str, column: str, result) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, results = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                words = (text.as_buffer().to_pybytes() if text.is_valid else b"").split()
                sizes.append(len(words))
                if spans.is_valid:
                    keep = np.ones(len(words), bool)
                    for span in spans.as_py():
                        keep[span["start"] : span["start"] + span["windows"] + FACTOR_WORDS - 1] = False
                    words = list(compress(words, keep.tolist()))
                removed.append(sizes[-1] - len(words))
                results.append(result(b" ".join(words)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(results, pa.string())],
                names=["doc_id", "n_words", "n_removed", column.split()[0]],
            )

    spans = copied_spans(docs, id_col, text_col).groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    joined = rows.withColumn("version", F.hash("text")).join(spans, ["doc_id", "version"], "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(run, f"doc_id long, n_words long, n_removed long, {column}")


_BLOCK = "key long, doc_id long, version int, start int, windows int, hashes binary"
_SPAN = "doc_id long, version int, start int, windows int"


def _runs(breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first, length) of the runs that begin where ``breaks`` is true."""
    firsts = np.flatnonzero(breaks)
    return firsts, np.diff(np.append(firsts, len(breaks)))


def _smallest_seed(words: np.ndarray) -> np.ndarray:
    """For every 20-word window the smallest hash of its 15 six-word runs."""
    low = window_hashes(words, SEED_WORDS)
    for step in (1, 2, 4, 7):
        low = np.minimum(low[:-step], low[step:])
    return low


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reference blocks of all documents.

    A window that already stands earlier in the same group of documents needs no lookup. It is sent as a
    finished span without hashes. So passages that very many documents share are sent once per group.
    """
    for batch in batches:
        batch = batch.take(pc.sort_indices(batch, [("doc_id", "ascending")]))
        names, versions = batch.column("doc_id").to_numpy(), batch.column("version").to_numpy()
        for words in hashed_words(batch.column("text"), lower=False):
            if len(words.hashes) < FACTOR_WORDS:
                continue
            hashes, seeds = window_hashes(words.hashes, FACTOR_WORDS), _smallest_seed(words.hashes)
            row = np.repeat(np.arange(len(words)), np.diff(words.bounds))[: len(hashes)]
            inside = np.flatnonzero(np.arange(len(hashes)) + FACTOR_WORDS <= words.bounds[row + 1])
            if not len(inside):
                continue
            hashes, seeds, row = hashes[inside], seeds[inside], row[inside]
            start, row = inside - words.bounds[row], row + words.first
            _, firsts, which = np.unique(hashes, return_index=True, return_inverse=True)
            first = firsts[which]
            known = (names[row] != names[row[first]]) | (start != start[first])
            breaks = np.ones(len(row), bool)
            breaks[1:] = (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1) | (known[1:] != known[:-1])
            breaks[1:] |= ~known[1:] & (seeds[1:] != seeds[:-1])
            at, sizes = _runs(breaks)
            packed = np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES]).tobytes()
            cuts = [None if done else packed[HASH_BYTES * a : HASH_BYTES * (a + n)] for a, n, done in zip(at.tolist(), sizes.tolist(), known[at].tolist())]
            keys = np.where(known[at], mix(names[row[at]].astype(np.uint64)), seeds[at])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(keys.view(np.int64)),
                    pa.array(names[row[at]]),
                    pa.array(versions[row[at]]),
                    pa.array(start[at].astype(np.int32)),
                    pa.array(sizes.astype(np.int32)),
                    pa.array(cuts, pa.binary()),
                ],
                names=[c.split()[0] for c in _BLOCK.split(", ")],
            )


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans that copy an earlier block. Rows come by key and document, so the first of equal windows is the source.

    Of the key that goes on in the next batch only the distinct windows and their first places are kept.
    """
    empty = np.zeros(0, np.int64)
    held_key, held = None, (np.zeros(0, np.uint64), empty, empty)
    for batch in batches:
        finished = pc.is_null(batch.column("hashes"))
        yield batch.filter(finished).select(["doc_id", "version", "start", "windows"])
        batch = batch.filter(pc.invert(finished))
        if not len(batch):
            continue
        key, names, versions, start, sizes = (batch.column(i).to_numpy() for i in range(5))
        if key[0] != held_key:
            held = (np.zeros(0, np.uint64), empty, empty)
        raw = np.frombuffer(b"".join(batch.column("hashes").to_pylist()), np.uint8).reshape(-1, HASH_BYTES)
        wide = np.zeros((len(raw), 8), np.uint8)
        wide[:, :HASH_BYTES] = raw
        row = np.repeat(np.arange(len(key)), sizes)
        place = start[row] + np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        windows = mix(wide.view(np.uint64).reshape(-1) ^ mix(key.view(np.uint64))[row])
        known = len(held[0])
        every, owner, begin = (np.concatenate(x) for x in zip(held, (windows, names[row], place)))
        _, firsts, which = np.unique(every, return_index=True, return_inverse=True)
        first = firsts[which]
        copied = ((owner != owner[first]) | (begin != begin[first]))[known:]
        at_end = np.concatenate([np.full(known, key[0] == key[-1]), key[row] == key[-1]]) & (first == np.arange(len(first)))
        held_key, held = key[-1], (every[at_end], owner[at_end], begin[at_end])
        chosen = np.flatnonzero(copied)
        if len(chosen):
            breaks = np.ones(len(chosen), bool)
            breaks[1:] = (row[chosen][1:] != row[chosen][:-1]) | (np.diff(chosen) != 1)
            at, lengths = _runs(breaks)
            at = chosen[at]
            yield pa.RecordBatch.from_arrays(
                [pa.array(names[row[at]]), pa.array(versions[row[at]]), pa.array(place[at].astype(np.int32)), pa.array(lengths.astype(np.int32))],
                names=["doc_id", "version", "start", "windows"],
            )
