"""Canonical length-limited Huffman code for token ids, with vectorised encoding and decoding.

A code is fully described by the length of each id's code word. Coded ids form one bit string;
every ``LANE`` ids its bit offset is noted, so a decoder can work on all lanes at once.
"""

from __future__ import annotations

import numpy as np

LANE = 128


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Code word length of each id, none above ``limit``, with the least total size (package-merge).

    Ids with count 0 get no code word. A single id gets one bit.
    """
    used = np.flatnonzero(counts)
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids do not fit into code words of {limit} bits")
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.float64)
    packages, orders = np.zeros(0), []
    for _ in range(limit):
        merged = np.concatenate([weights, packages])
        order = np.argsort(merged, kind="stable")
        orders.append(order)
        merged = merged[order]
        packages = merged[0 : len(merged) // 2 * 2 : 2] + merged[1::2]
    taken = 2 * len(used) - 2
    for order in reversed(orders):
        chosen = order[:taken]
        items = chosen[chosen < len(used)]
        lengths[used[items]] += 1
        taken = 2 * (len(chosen) - len(items))
    return lengths


def code_words(lengths: np.ndarray) -> np.ndarray:
    """The canonical code words: ordered by length, then by id."""
    words, order = np.zeros(len(lengths), np.uint64), np.lexsort([np.arange(len(lengths)), lengths])
    order = order[lengths[order] > 0]
    if len(order):
        deepest = int(lengths.max())
        steps = np.uint64(1) << (deepest - lengths[order].astype(np.int64)).astype(np.uint64)
        words[order] = (np.cumsum(steps) - steps) >> (deepest - lengths[order].astype(np.int64)).astype(np.uint64)
    return words


def encode(ids: np.ndarray, lengths: np.ndarray, words: np.ndarray) -> tuple[bytes, np.ndarray]:
    """(bit string, bit offset of every ``LANE``-th id). The first bit is the highest of the first byte."""
    if not len(ids):
        return b"", np.zeros(0, np.uint32)
    sizes = lengths[ids].astype(np.int64)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    # each code word lies in a 64-bit frame that begins at a multiple of 32 bits, so frames overlap by half
    frames = words[ids] << (64 - (starts & 31) - sizes).astype(np.uint64)
    at = starts >> 5
    firsts = np.flatnonzero(np.diff(at, prepend=-1))
    sums = np.add.reduceat(frames, firsts)  # no two code words share a bit
    out = np.zeros(int(ends[-1] + 31) // 32 + 2, np.uint32)
    out[at[firsts]] = (sums >> np.uint64(32)).astype(np.uint32)
    out[at[firsts] + 1] |= (sums & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    return out.astype(">u4").tobytes()[: int(ends[-1] + 7) // 8], starts[::LANE].astype(np.uint32)


class Decoder:
    """Decodes by one table that maps the next bits to an id and its code word length."""

    def __init__(self, lengths: np.ndarray):
        self.bits = max(1, int(lengths.max(initial=1)))
        order = np.lexsort([np.arange(len(lengths)), lengths])
        order = order[lengths[order] > 0]
        spans = 1 << (self.bits - lengths[order].astype(np.int64))
        table = np.repeat((order.astype(np.uint64) << np.uint64(8)) | lengths[order], spans)
        self.table = np.concatenate([table, np.zeros((1 << self.bits) - len(table), np.uint64)])

    def decode(self, coded: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` ids of a bit string; each step reads one id of every lane."""
        if not count:
            return np.zeros(0, np.uint32)
        raw = np.frombuffer(coded + b"\0" * (12 - len(coded) % 4), ">u4").astype(np.uint64)
        frames = (raw[:-1] << np.uint64(32)) | raw[1:]
        at = checkpoints.astype(np.int64)
        out = np.zeros((LANE, len(at)), np.uint32)
        last, drop = len(frames) - 1, np.uint64(64 - self.bits)
        for step in range(min(LANE, count)):
            found = self.table[(frames[np.minimum(at >> 5, last)] << (at & 31).astype(np.uint64)) >> drop]
            out[step] = found >> np.uint64(8)
            at += (found & np.uint64(255)).astype(np.int64)
        return out.T.reshape(-1)[:count]
