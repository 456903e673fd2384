"""SentencePiece encoding with merge-type (BPE) vocabularies.

An agenda holds all adjacent symbol pairs that form a piece, best score first and leftmost among
equals. The top pair is merged until none is left; characters without a piece fall back to their
bytes. Texts are cut where no piece of the vocabulary reaches across, and each distinct span is
encoded once. Every batch is checked against the sentencepiece library.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitforge.llm.memo import SpanMemo, edges_of
from fitforge.llm.words import text_chunks

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"  # stands for a space inside pieces


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids, decoded, matches_library) for every row; ``decoded`` is the library's decoding of the ids.

    Null and empty texts have no ids and decode to an empty text. Repeated rows and rows without an id
    are encoded like any other.
    """
    return _over_texts(docs, model_file, id_col, text_col, "ids array<int>, decoded string", lambda ids, ends, decoded: (_lists(ids, ends), decoded), True)


def token_ids(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids, decoded) for every row. Ids that differ from the library's raise an error."""
    columns = "n_tokens long, ids array<int>, decoded string"
    return _over_texts(docs, model_file or default_model(), "doc_id", "text", columns, lambda ids, ends, decoded: (np.diff(ends), _lists(ids, ends), decoded))


def default_model() -> str:
    """The merge-type vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_piece_digests(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text for the whole ``documents`` table.

    Ids that differ from the library's raise an error.
    """
    sha = lambda texts: [hashlib.sha256(text).hexdigest() for text in texts]
    columns = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    digests = lambda ids, ends, decoded: (np.diff(ends), sha(_decimals(ids, ends)), sha(text.encode() for text in decoded))
    return _over_texts(docs, model_file or default_model(), "doc_id", "text", columns, digests)


class PieceEncoder:
    """Encodes single spans by the vocabulary of a sentencepiece model."""

    def __init__(self, processor):
        pieces = range(processor.vocab_size())
        names = [processor.id_to_piece(i) for i in pieces]
        plain = [i for i in pieces if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i) or processor.is_unused(i))]
        self.ids = {names[i]: i for i in plain}
        self.ranks = {names[i]: -processor.get_score(i) for i in plain}
        self.bytes = [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(SPACE in name.lstrip(SPACE) for name in self.ids):
            raise ValueError("the vocabulary has pieces that reach over a space")
        self.newline_alone = not any("\n" in name for name in self.ids)
        self._pair_table()

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Marks bytes before which no piece reaches across: a space after another character, and around line feeds."""
        cut = np.zeros(len(data), bool)
        before, after = data[:-1], data[1:]
        # the last byte of SPACE itself, which may be part of the text, is no safe place
        cut[1:] = (after == 32) & (before != 32) & (before != SPACE.encode()[-1])
        if self.newline_alone:
            cut[1:] |= (before == 10) | (after == 10)
        return cut

    def encode_all(self, spans: list[bytes]) -> list[list[int]]:
        """The ids of every span. Spans of like length are merged together, one pair of each at a time."""
        results: list = [None] * len(spans)
        texts = [span.decode().replace(" ", SPACE) for span in spans]
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        for low, high in ((0, 6), (6, 10), (10, 16), (16, 32)):
            chosen = np.flatnonzero((sizes > low) & (sizes <= high))
            if len(chosen):
                for i, ids in zip(chosen.tolist(), self._merge_all([texts[i] for i in chosen.tolist()], high)):
                    results[i] = ids
        return [self.encode(text) if ids is None else ids for text, ids in zip(texts, results)]

    def _pair_table(self) -> None:
        """Symbols are numbered; ``keys`` lists the pairs of symbols that form a piece, in order."""
        symbols = {name: i for i, name in enumerate(self.ids)}
        for name in self.ids:
            for letter in name:
                symbols.setdefault(letter, len(symbols))
        pairs = sorted(
            (symbols[name[:i]] * len(symbols) + symbols[name[i:]], self.ranks[name], symbols[name])
            for name in self.ids
            for i in range(1, len(name))
            if name[:i] in symbols and name[i:] in symbols
        )
        self.keys, self.pair_ranks, self.pair_symbols = (np.array(x, t) for x, t in zip(zip(*pairs), (np.int64, np.float32, np.int32)))
        self.count = len(symbols)
        self.letters = np.full(0x110000, -1, np.int32)
        for name, i in symbols.items():
            if len(name) == 1:
                self.letters[ord(name)] = i
        self.symbol_ids = np.full(len(symbols) + 1, -1, np.int64)
        self.symbol_ids[: len(self.ids)] = list(self.ids.values())

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(rank, merged symbol) of every pair; the rank is infinite where it forms no piece."""
        wanted = left.astype(np.int64) * self.count + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        formed = (self.keys[at] == wanted) & (left >= 0) & (right >= 0)
        return np.where(formed, self.pair_ranks[at], np.float32(np.inf)), self.pair_symbols[at]

    def _merge_all(self, texts: list[str], width: int) -> list[list[int] | None]:
        """The ids of texts of up to ``width`` characters; None for one with a character that is no piece."""
        letters = np.frombuffer("".join(t.ljust(width, "\0") for t in texts).encode("utf-32-le"), np.uint32).reshape(-1, width)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        columns = np.arange(width)
        symbols = np.where(columns < sizes[:, None], self.letters[letters], -2)
        done, rows = symbols.copy(), np.arange(len(texts))
        ranks, merged = self._pairs(symbols[:, :-1], symbols[:, 1:])
        while len(rows):
            best = ranks.argmin(axis=1)
            every = np.arange(len(rows))
            open_ = np.isfinite(ranks[every, best])
            done[rows[~open_]] = symbols[~open_]
            rows, best, symbols, ranks, merged = rows[open_], best[open_], symbols[open_], ranks[open_], merged[open_]
            every = every[: len(rows)]
            symbols[every, best] = merged[every, best]
            # close the gap that the right symbol leaves
            take = np.minimum(columns + (columns > best[:, None]), width - 1)
            symbols = np.take_along_axis(symbols, take, axis=1)
            symbols[:, -1] = -2
            take = np.minimum(take[:, :-1], width - 2)
            ranks, merged = np.take_along_axis(ranks, take, axis=1), np.take_along_axis(merged, take, axis=1)
            ranks[:, -1] = np.inf
            for left in (np.maximum(best - 1, 0), np.minimum(best, width - 2)):
                ranks[every, left], merged[every, left] = self._pairs(symbols[every, left], symbols[every, left + 1])
        ids = np.where(done >= 0, self.symbol_ids[done], done)
        whole = ~((ids == -1).any(axis=1))
        lengths = (done != -2).sum(axis=1).tolist()
        return [row[:n] if ok else None for row, n, ok in zip(ids.tolist(), lengths, whole.tolist())]

    def encode(self, text: str) -> list[int]:
        """The ids of one text of any length, with spaces written as ``SPACE``."""
        known = self.ids.get(text)
        ranks = self.ranks
        symbols: list[str | None] = list(text)
        size = len(symbols)
        if size == 1 and known is not None:
            return [known]
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        agenda = []
        for i in range(size - 1):
            pair = text[i : i + 2]
            rank = ranks.get(pair)
            if rank is not None:
                agenda.append((rank, i, pair))
        heapify(agenda)
        while agenda:
            _, left, pair = heappop(agenda)
            first = symbols[left]
            right = after[left]
            if first is None or right >= size or len(first) + len(symbols[right]) != len(pair):
                continue  # one of the two has been merged since
            symbols[left], symbols[right] = pair, None
            follower = after[left] = after[right]
            if follower < size:
                before[follower] = left
                longer = pair + symbols[follower]
                rank = ranks.get(longer)
                if rank is not None:
                    heappush(agenda, (rank, left, longer))
            ahead = before[left]
            if ahead >= 0:
                longer = symbols[ahead] + pair
                rank = ranks.get(longer)
                if rank is not None:
                    heappush(agenda, (rank, ahead, longer))
        found = []
        for symbol in symbols:
            if symbol is not None:
                known = self.ids.get(symbol)
                found.extend([known] if known is not None else [self.bytes[b] for b in symbol.encode()])
        return found


def _over_texts(docs: DataFrame, model_file: str, id_col: str, text_col: str, columns: str, result, report: bool = False) -> DataFrame:
    """``result`` turns the ids of a group of documents, their ends and the decoded texts into ``columns``.

    All ids are compared with the library's. A difference is reported in a column of its own or raises an error. A
    batch is answered in small groups of documents, so memory doesn't grow with it.
    """
    columns += ", matches_library boolean" if report else ""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_file=model_file)
        own = PieceEncoder(library)
        memo = SpanMemo(own.encode_all)
        schema = pa.schema([pa.field("doc_id", pa.int64()), *_arrow_fields(columns)])
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            # the library puts a space before every text that is not empty
            spaced = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(" ", texts, ""))
            for first, offsets, data in text_chunks(spaced):
                edges = edges_of(data, own.cuts(data), offsets)
                found, before = memo.lookup(data, edges)
                ends = before[np.searchsorted(edges, offsets)]
                names = batch.column("doc_id").slice(first, len(ends) - 1)
                flat, bounds = found.tolist(), ends.tolist()
                ids = [flat[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
                expected = library.encode(texts[first : first + len(ids)].to_pylist(), num_threads=1)
                same = [x == y for x, y in zip(ids, expected)]
                if not (report or all(same)):
                    raise ValueError(f"the ids of document {names[same.index(False)]} differ from those of the sentencepiece library")
                values = [*result(found, ends, library.decode(ids, num_threads=1)), *([same] if report else [])]
                yield pa.RecordBatch.from_arrays([names, *(v if isinstance(v, pa.Array) else pa.array(v, f.type) for v, f in zip(values, list(schema)[1:]))], schema=schema)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id long, {columns}")


def _lists(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32)))


@cache
def _decimal_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The decimal text of every number below ``size``, each followed by a comma, and the lengths."""
    texts = np.char.add(np.arange(size).astype("S"), b",")
    return texts.view(np.uint8).reshape(size, -1), np.char.str_len(texts)


def _decimals(ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """The ids of each document in decimal, joined by commas."""
    texts, lengths = _decimal_table(1 << max(int(ids.max(initial=0)).bit_length(), 15))
    rows, sizes = texts[ids], lengths[ids]
    joined = rows[np.arange(rows.shape[1]) < sizes[:, None]].tobytes()
    at = np.concatenate([[0], np.cumsum(sizes)])[ends].tolist()
    return [joined[a : max(b - 1, a)] for a, b in zip(at[:-1], at[1:])]


def _arrow_fields(columns: str) -> list[pa.Field]:
    kinds = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_(), "array<int>": pa.list_(pa.int32())}
    return [pa.field(name, kinds[kind]) for name, kind in (c.split() for c in columns.split(", "))]
