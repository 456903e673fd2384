"""Quality scores by an additive model with pairwise interactions.

Every text is described by a few shape features. Each feature is cut into bins, and cyclic boosting
fits shallow trees to one feature after the other, adding them into a lookup table per feature;
the pairs that explain most of what is left get two-dimensional tables. A score is the sum of the
table entries of a document's bins, so every feature's effect can be read off its table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitforge.llm.labelled import fold, labelled_sample
from fitforge.llm.words import Words, hashed_words, window_hashes

CUT = 0.3
FOLDS, HELD_OUT = 5, 0
PER_CLASS = 5000  # largest number of training documents of each class

BINS = 32
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 120
RATE = 0.1

FEATURES = [
    "words",  # logarithm of the number of words
    "word_length",
    "capitals",  # share of A-Z among letters a-z and A-Z
    "digits",
    "marks",  # share of ASCII punctuation other than full stops and commas
    "stops",  # full stops and commas per word
    "marked_words",  # share of words that end in punctuation other than full stops and commas
    "repeated_neighbour",  # share of words equal to the one before
    "distinct_words",
    "repeated_runs",  # share of five-word runs that occur earlier in the text
    "line_words",  # logarithm of the words per line
    "short_words",  # share of words of one byte, such as column separators
]


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text; null, empty and blank texts have zeros only."""
    return np.concatenate([np.zeros((0, len(FEATURES))), *(_features(words) for words in hashed_words(texts, lower=False))])


def _features(words: Words) -> np.ndarray:
    data, bounds = words.data, words.bounds
    counts = np.diff(bounds)
    some = np.maximum(counts, 1)

    def per_document(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])

    def in_words(flags: np.ndarray) -> np.ndarray:
        """Bytes with the flag inside each document's words."""
        sums = np.concatenate([[0], np.cumsum(flags)])
        return per_document(sums[words.ends] - sums[words.starts])

    size = words.ends - words.starts
    total = np.maximum(per_document(size), 1)
    capital, small = (data >= 65) & (data <= 90), (data >= 97) & (data <= 122)
    digit, stop = (data >= 48) & (data <= 57), (data == 44) | (data == 46)
    mark = (data > 32) & (data < 127) & ~(capital | small | digit | stop)
    line_feeds = np.concatenate([[0], np.cumsum(data == 10)])
    last, first = words.ends[np.maximum(bounds[1:] - 1, 0)] if len(size) else 0, words.starts[np.minimum(bounds[:-1], max(len(size) - 1, 0))] if len(size) else 0
    lines = np.where(counts > 0, line_feeds[last] - line_feeds[first] + 1, 1)
    same = np.zeros(len(size), bool)
    same[1:] = words.hashes[1:] == words.hashes[:-1]
    same[bounds[:-1][counts > 0]] = False
    distinct, repeated = np.zeros(len(counts)), np.zeros(len(counts))
    for i in np.flatnonzero(counts):
        own = words.hashes[bounds[i] : bounds[i + 1]]
        distinct[i] = len(np.unique(own))
        runs = window_hashes(own, 5)
        repeated[i] = 1 - len(np.unique(runs)) / len(runs) if len(runs) else 0
    columns = [
        np.log1p(counts),
        total / some,
        in_words(capital) / np.maximum(in_words(capital | small), 1),
        in_words(digit) / total,
        in_words(mark) / total,
        in_words(stop) / some,
        per_document(mark[words.ends - 1]) / some,
        per_document(same) / some,
        distinct / some,
        repeated,
        np.log1p(counts / lines),
        per_document(size == 1) / some,
    ]
    return np.where(counts[:, None] > 0, np.stack(columns, axis=1), 0.0)


class AdditiveModel:
    """Lookup tables over binned features, and over pairs of them."""

    def fit(self, features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
        """Cyclic boosting on the logistic loss. Rows of one class, or no rows, give a constant score."""
        columns = range(features.shape[1])
        cuts = [np.unique(np.quantile(features[:, c], np.linspace(0, 1, BINS + 1)[1:-1])) if len(features) else np.zeros(0) for c in columns]
        self.cuts, self.pairs, self.pair_tables = cuts, [], []
        self.tables = [np.zeros(len(c) + 1) for c in cuts]
        share = (labels.sum() + 1) / (len(labels) + 2)
        self.start = float(np.log(share / (1 - share)))
        if len(set(labels.tolist())) < 2:
            return self
        bins = self._bins(features)
        raw = np.full(len(labels), self.start)
        for _ in range(ROUNDS):
            for c in columns:
                step = RATE * _tree(bins[:, c], len(self.tables[c]), *_slopes(raw, labels))
                self.tables[c] += step
                raw += step[bins[:, c]]
        grids = self._grids(bins)
        every = [(a, b) for a in columns for b in columns if a < b]
        gains = [_pair_tree(grids[:, a] * PAIR_BINS + grids[:, b], *_slopes(raw, labels))[1] for a, b in every]
        self.pairs = [every[i] for i in np.argsort(gains)[::-1][:PAIRS]]
        self.pair_tables = [np.zeros(PAIR_BINS**2) for _ in self.pairs]
        for _ in range(ROUNDS // 2):
            for (a, b), table in zip(self.pairs, self.pair_tables):
                cells = grids[:, a] * PAIR_BINS + grids[:, b]
                step = RATE * _pair_tree(cells, *_slopes(raw, labels))[0]
                table += step
                raw += step[cells]
        return self

    def _bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(cuts, features[:, c], side="right") for c, cuts in enumerate(self.cuts)], axis=1)

    def _grids(self, bins: np.ndarray) -> np.ndarray:
        return bins * PAIR_BINS // np.array([len(t) for t in self.tables])

    def score(self, features: np.ndarray) -> np.ndarray:
        """Chance of good quality, from 0 to 1."""
        bins = self._bins(features)
        raw = self.start + sum(table[bins[:, c]] for c, table in enumerate(self.tables))
        grids = self._grids(bins)
        for (a, b), table in zip(self.pairs, self.pair_tables):
            raw = raw + table[grids[:, a] * PAIR_BINS + grids[:, b]]
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def _slopes(raw: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    chance = 1 / (1 + np.exp(-raw))
    return labels - chance, chance * (1 - chance)


def _split(gradient: np.ndarray, weight: np.ndarray) -> tuple[int, float]:
    """(bins on the left side, gain) of the best cut; 0 bins where none helps."""
    g, w = np.cumsum(gradient), np.cumsum(weight) + 1
    gains = g[:-1] ** 2 / w[:-1] + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + 1) - g[-1] ** 2 / w[-1]
    best = int(gains.argmax()) if len(gains) else 0
    return (best + 1, float(gains[best])) if len(gains) and gains[best] > 1e-9 else (0, 0.0)


def _tree(bins: np.ndarray, size: int, gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The values per bin of a tree with up to four leaves."""
    g, w = np.bincount(bins, gradient, size), np.bincount(bins, weight, size)
    middle, _ = _split(g, w)
    edges = {0, middle, size}
    for a, b in ((0, middle), (middle, size)):
        edges.add(a + _split(g[a:b], w[a:b])[0] if b > a else a)
    edges = sorted(edges)
    return np.concatenate([np.full(b - a, g[a:b].sum() / (w[a:b].sum() + 1)) for a, b in zip(edges[:-1], edges[1:])])


def _pair_tree(cells: np.ndarray, gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """(values per cell, gain) of a tree that cuts the first feature once and each side by the second."""
    g, w = (np.bincount(cells, x, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS) for x in (gradient, weight))
    best, best_gain = np.zeros((PAIR_BINS, PAIR_BINS)), 0.0
    for row in range(1, PAIR_BINS):
        table, gain = np.zeros((PAIR_BINS, PAIR_BINS)), 0.0
        for side in (slice(0, row), slice(row, PAIR_BINS)):
            a, b = g[side].sum(axis=0), w[side].sum(axis=0)
            cut, _ = _split(a, b)
            for part in (slice(0, cut), slice(cut, PAIR_BINS)):
                value = a[part].sum() / (b[part].sum() + 1)
                table[side, part] = value
                gain += value * a[part].sum()
        if gain > best_gain:
            best, best_gain = table, gain
    return best.reshape(-1), best_gain


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> AdditiveModel:
    """Fit on at most ``per_class`` documents of each class; ``labels`` has doc_id and a 0/1 ``label``."""
    sample = labelled_sample(docs, labels, per_class)
    return AdditiveModel().fit(text_features(sample.column("text").combine_chunks()), sample.column("label").to_numpy())


def quality_scores(docs: DataFrame, model: AdditiveModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score) of every row, from the whole text.

    Null, empty and blank texts share the score of a text without words. An empty table gives an
    empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(text_features(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the whole ``documents`` table after fitting on the ``labels`` table without the held-out fold."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(fold("doc_id", FOLDS) != HELD_OUT)
    scores = quality_scores(docs, fit_quality(docs, labels.select("doc_id", F.col("quality").alias("label"))))
    return scores.select("doc_id", (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"))
