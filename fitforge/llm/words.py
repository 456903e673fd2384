"""Vectorised word hashing for whole texts.

Words are runs of characters other than ASCII white space (``[^\\x20\\x09-\\x0D]+``). Every word
gets a 64-bit hash of its UTF-8 bytes that is the same in every process, so tasks on different
machines agree on it. The work runs over the raw bytes of many documents at once; no Python
object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18  # documents are hashed in groups of about this many bytes, which bounds memory

BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

_powers: dict[str, np.ndarray] = {}


def _power_table(name: str, base: np.uint64, size: int) -> np.ndarray:
    """base**0 .. base**(size-1) modulo 2**64; the table is kept up to a few chunks' length."""
    table = _powers.get(name)
    if table is None or len(table) < size:
        factors = np.full(max(size, 2 * CHUNK_BYTES), base, dtype=np.uint64)
        factors[0] = 1
        table = np.cumprod(factors, dtype=np.uint64)
        if len(table) <= 4 * CHUNK_BYTES:
            _powers[name] = table
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Words:
    """The words of a group of documents, in order.

    ``hashes[bounds[i]:bounds[i + 1]]`` are the words of document ``first + i``; ``starts`` and ``ends``
    are byte positions in ``data``.
    """

    first: int
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first document, byte offsets of documents, bytes) for groups of consecutive documents.

    A null text counts as empty. A document is never cut; one longer than a chunk stands alone.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        part = offsets[first : last + 1]
        yield first, part - part[0], data[part[0] : part[-1]]
        first = last


def hashed_words(texts: pa.Array, lower: bool) -> Iterator[Words]:
    """The hashed words of all documents, chunk by chunk; ``lower`` maps A-Z to a-z first."""
    for first, offsets, data in text_chunks(texts):
        size = len(data)
        if lower:
            capitals = (data >= 65) & (data <= 90)
            data = data + (capitals.astype(np.uint8) << 5)
        inside = (data != 32) & ((data < 9) | (data > 13))
        edge = np.zeros(size + 1, dtype=bool)
        edge[offsets] = True
        begins = inside.copy()
        begins[1:] &= ~inside[:-1] | edge[1:size]
        finishes = inside.copy()
        finishes[:-1] &= ~inside[1:] | edge[1:size]
        starts = np.flatnonzero(begins)
        ends = np.flatnonzero(finishes) + 1
        yield Words(first, np.searchsorted(starts, offsets), span_hashes(data, starts, ends), starts, ends, data)


def letter_runs(texts: pa.Array) -> Iterator[Words]:
    """As ``hashed_words``, for runs of letters: A-Z in lower case, and every character outside ASCII."""
    for first, offsets, data in text_chunks(texts):
        data = data + (((data >= 65) & (data <= 90)).astype(np.uint8) << 5)
        inside = ((data >= 97) & (data <= 122)) | (data >= 128)
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[offsets] = True
        begins, finishes = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1] | edge[1:-1]
        finishes[:-1] &= ~inside[1:] | edge[1:-1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
        yield Words(first, np.searchsorted(starts, offsets), span_hashes(data, starts, ends), starts, ends, data)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of every span of ``data``."""
    size = len(data)
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table("up", BASE, size + 1)[:size], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table("down", BASE_INVERSE, size + 1)[starts])


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start .. start + length - 1 of every run, one run after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive words; entry i covers words i .. i + width - 1."""
    count = len(words) - width + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = words[:count].copy()
    for step in range(1, width):
        total *= BASE
        total += words[step : step + count]
    return mix(total)
