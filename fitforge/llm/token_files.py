"""Files of entropy-coded token ids.

Documents are tokenized, ordered by id and written as blocks of Huffman-coded ids. The code comes
from the counts of all ids. A folder written by ``write_token_files`` holds

* ``blocks``: Parquet rows (part, block, doc_ids, n_tokens, start, coded, checkpoints). Parts follow
  one another in document order, ``start`` counts the part's ids before the block, ``doc_ids`` and
  ``n_tokens`` list its documents. Every block can be decoded alone.
* ``code``: Parquet rows (id, length), the code word length of each id.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fitforge.llm import huffman
from fitforge.llm.memo import SpanMemo, edges_of
from fitforge.llm.words import text_chunks
from fitforge.session import ensure_checkpoint_dir, work_dir

END_ID = 0
BLOCK_IDS = 1 << 20  # a block closes with the document that reaches this many ids
CODE_BITS = 16  # longest code word; a vocabulary of more than 65,536 used ids needs more


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", code_bits: int = CODE_BITS
) -> None:
    """Tokenize every text, end it with id 0 and write all ids to ``folder`` in ascending id order.

    A null text counts as empty: it holds the end id only. Rows that share an id follow one another,
    rows without an id come first. An empty table gives files without blocks.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    tokens = f"{work_dir(spark, 'tokens')}/tokens"
    rows.mapInArrow(_tokenize(tokenizer_file), "doc_id long, n_tokens long, ids binary").write.option(
        "compression", "none"
    ).parquet(tokens)
    stored = spark.read.parquet(tokens)
    counts = stored.select("n_tokens", "ids").mapInArrow(_count_ids, "id long, count long").groupBy("id").agg(F.sum("count")).collect()
    used = np.zeros(1 + max((r[0] for r in counts), default=0), np.int64)  # one entry per id of the vocabulary
    for token, count in counts:
        used[token] = count
    lengths = huffman.code_lengths(used, code_bits)
    spark.createDataFrame([(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)], "id long, length int").coalesce(1).write.parquet(
        f"{folder}/code"
    )
    ordered = stored.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_encode(lengths), _BLOCKS).write.option("compression", "none").parquet(f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document: ``start`` counts the ids of all documents before it."""
    return _read(spark, folder, lambda ids: ids.astype("<u4").tobytes(), "ids binary")


def read_token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """As ``read_token_files``, with the CRC-32 of the ids as unsigned 32-bit integers in place of the ids."""
    return _read(spark, folder, lambda ids: zlib.crc32(ids.astype("<u4").tobytes()), "ids_crc32 long")


def document_token_checksums(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the whole ``documents`` table as token files and read them back."""
    folder = work_dir(spark, "token-files")
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), folder, tokenizer_file)
    return read_token_checksums(spark, folder)


_BLOCKS = (
    "part int, block int, doc_ids array<long>, n_tokens array<long>, start long, block_tokens long, coded binary, checkpoints binary"
)


def _is(values: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(values.encode("latin-1"))] = True
    return table


_LETTERS = _is("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
_MARKS = _is('!"#$%&()*+,-./:;<=>?@[]^_`{|}~')  # no apostrophe: it may start a contraction
_SOLID = _LETTERS | _MARKS | _is("0123456789'")
_BLANKS = _is(" \t\n\r\v\f")


def cut_points(data: np.ndarray) -> np.ndarray:
    """Marks the bytes before which byte-level BPE never merges: white space after a visible ASCII
    character or a Latin letter with a mark, and a punctuation mark after a letter."""
    cuts = np.zeros(len(data), bool)
    if len(data):
        latin = np.zeros(len(data), bool)  # last bytes of U+00C0 to U+00FF without the signs for times and division
        latin[1:] = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
        cuts[1:] = (_SOLID[data] | latin)[:-1] & _BLANKS[data[1:]]
        cuts[1:] |= (_LETTERS[data] | latin)[:-1] & _MARKS[data[1:]]
    return cuts


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def _tokenize(tokenizer_file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.encode_special_tokens = True
        model, letters = tokenizer.model, _byte_letters()

        def encode(span: bytes) -> list[int]:
            if span.lstrip(b" ").isalpha() and span[1:2] != b" ":  # a single word needs no further splitting
                return [t.id for t in model.tokenize(span.decode().replace(" ", letters[32]))]
            text = span.decode()
            word = text[1:] if text[0] == " " else text
            if word.isalpha() and max(word) < "\u0250":  # the same for other Latin words
                return [t.id for t in model.tokenize(span.decode("latin-1").translate(letters))]
            return tokenizer.encode(text, add_special_tokens=False).ids

        memo = SpanMemo(lambda spans: list(map(encode, spans)))
        for batch in batches:
            sizes, packed = [], []
            for _, offsets, data in text_chunks(batch.column("text")):
                edges = edges_of(data, cut_points(data), offsets)
                ids, before = memo.lookup(data, edges)
                ends = before[np.searchsorted(edges, offsets)].tolist()
                for a, b in zip(ends[:-1], ends[1:]):
                    sizes.append(b - a + 1)
                    packed.append(pack_ids(np.append(ids[a:b], np.uint32(END_ID))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(packed, pa.binary())], names=["doc_id", "n_tokens", "ids"]
            )

    return run


_ZSTD = pa.Codec("zstd", 1)


def pack_ids(ids: np.ndarray) -> bytes:
    """Ids by byte planes, compressed: the high bytes are mostly equal."""
    return _ZSTD.compress(np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T), asbytes=True)


def unpack_ids(packed: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(_ZSTD.decompress(packed, 4 * count), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").reshape(-1)


def _unpacked(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for count, packed in zip(batch.column("n_tokens").to_pylist(), batch.column("ids")):
        yield unpack_ids(packed.as_buffer(), count)


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        counts = np.bincount(np.concatenate([np.zeros(0, np.uint32), *_unpacked(batch)]), minlength=len(total))
        counts[: len(total)] += total
        total = counts
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], names=["id", "count"])


def _encode(lengths: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part = huffman.code_words(lengths), TaskContext.get().partitionId()
        names, held, size, start, block = [], [], 0, 0, 0

        def close() -> pa.RecordBatch:
            coded, checkpoints = huffman.encode(np.concatenate(held), lengths, words)
            row = [part, block, names, [len(x) for x in held], start, size, coded, checkpoints.tobytes()]
            kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(row, kinds)], names=[x.split()[0] for x in _BLOCKS.split(", ")])

        for batch in batches:
            for name, ids in zip(batch.column("doc_id").to_pylist(), _unpacked(batch)):
                names.append(name)
                held.append(ids)
                size += len(ids)
                if size >= BLOCK_IDS:
                    yield close()
                    names, held, start, block, size = [], [], start + size, block + 1, 0
        if held:
            yield close()

    return run


def _read(spark: SparkSession, folder: str, of_ids, column: str) -> DataFrame:
    code = spark.read.parquet(f"{folder}/code").collect()  # one row per id of the vocabulary
    lengths = np.zeros(1 + max((r["id"] for r in code), default=0), np.uint8)
    for r in code:
        lengths[r["id"]] = r["length"]
    name, kind = column.split()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = huffman.Decoder(lengths)
        for batch in batches:
            for block in batch.to_pylist():
                sizes = np.array(block["n_tokens"], np.int64)
                ids = decoder.decode(block["coded"], np.frombuffer(block["checkpoints"], np.uint32), int(sizes.sum()))
                ends = np.cumsum(sizes)
                results = [of_ids(ids[a:b]) for a, b in zip((ends - sizes).tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([block["part"]] * len(sizes), pa.int32()),
                        pa.array(block["doc_ids"], pa.int64()),
                        pa.array(block["start"] + ends - sizes),
                        pa.array(sizes),
                        pa.array(results, pa.int64() if kind == "long" else pa.binary()),
                    ],
                    names=["part", "doc_id", "in_part", "n_tokens", name],
                )

    blocks = spark.read.parquet(f"{folder}/blocks")
    # one row per part, so a single task can add them up
    parts = blocks.groupBy("part").agg(F.sum("block_tokens").alias("total"))
    before = parts.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    documents = blocks.mapInArrow(run, f"part int, doc_id long, in_part long, n_tokens long, {column}")
    return documents.join(before, "part").select("doc_id", (F.col("before") + F.col("in_part")).alias("start"), "n_tokens", name)
