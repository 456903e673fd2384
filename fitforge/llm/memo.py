"""Token ids of text spans, encoded once for each distinct span.

A tokenizer that never merges over certain boundaries gives a span the same ids wherever it
stands. So a text can be cut there, and only spans not met before need the tokenizer itself.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np

from fitforge.llm.words import ragged, span_hashes


class SpanMemo:
    """Remembers the ids of up to ``limit`` distinct spans, then starts afresh; that bounds its memory."""

    def __init__(self, encode: Callable[[list[bytes]], list[list[int]]], limit: int = 1_000_000):
        self.encode = encode
        self.limit = limit
        self._forget()

    def _forget(self) -> None:
        self.places: dict[int, int] = {}
        self.starts = np.zeros(1, np.int64)  # where the ids of each span begin, and the end of the last
        self.ids = np.zeros(1 << 16, np.uint32)

    def lookup(self, data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all spans in order, number of ids before each edge) of the spans between ``edges``."""
        if len(self.places) > self.limit:
            self._forget()
        starts, ends = edges[:-1], edges[1:]
        distinct, firsts, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        at = [self.places.get(key) for key in distinct.tolist()]
        new = [i for i, place in enumerate(at) if place is None]
        if new:
            raw, begins, finishes = data.tobytes(), starts[firsts[new]].tolist(), ends[firsts[new]].tolist()
            self._add(self.encode([raw[a:b] for a, b in zip(begins, finishes)]))
            for i, key in zip(new, distinct[new].tolist()):
                at[i] = self.places[key] = len(self.places)
        at = np.array(at, np.int64)[which]
        lengths = self.starts[at + 1] - self.starts[at]
        return self.ids[ragged(self.starts[at], lengths)], np.concatenate([[0], np.cumsum(lengths)])

    def _add(self, found: list[list[int]]) -> None:
        last = self.starts[-1]
        starts = last + np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
        self.starts = np.concatenate([self.starts, starts])
        if starts[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(starts[-1], np.uint32)])
        self.ids[last : starts[-1]] = np.fromiter(chain.from_iterable(found), np.uint32, starts[-1] - last)


def edges_of(data: np.ndarray, cuts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """All edges in order: ``cuts[i]`` marks a cut before byte i, ``offsets`` bound the documents."""
    edge = np.append(cuts, True)
    edge[offsets] = True
    return np.flatnonzero(edge)
