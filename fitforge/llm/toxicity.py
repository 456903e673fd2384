"""Toxicity scores by a small convolutional text classifier.

Each word is the sum of two hashed embeddings: of the whole word and of its first bytes. Filters of
several widths slide over the words, the strongest response of each filter in the document is
kept, and a logistic layer adds them up. All weights are trained in numpy on a bounded sample. For
scoring, embeddings and filters are multiplied beforehand, so a word costs one table row.

The cut between toxic and clean differs by language. The language is guessed from the text's own
function words, and scores are shifted so that ``CUT`` is the best threshold in every language.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitforge.llm.labelled import fold, labelled_rows
from fitforge.llm.words import letter_runs, span_hashes

CUT = 0.3
CALIBRATION_FOLDS = 3
FOLDS, HELD_OUT = 4, 2
PER_CLASS = 3000  # largest number of training documents of each class

BUCKETS = 1 << 16
SIZE = 8  # of an embedding
WIDTHS = (1, 2, 3)
FILTERS = 4  # of each width
PREFIX_BYTES = 4
EPOCHS = 8
PADS = max(WIDTHS) + 1  # empty places after each document, so that no filter reaches the next one

# frequent function words that tell apart the languages whose thresholds are calibrated
FUNCTION_WORDS = {
    "en": ["the", "of", "and", "to", "that", "is", "was", "for", "with", "this"],
    "de": ["der", "die", "und", "das", "den", "ist", "nicht", "ein", "mit", "von"],
    "fr": ["le", "les", "et", "des", "une", "est", "dans", "pour", "qui", "du"],
    "es": ["el", "los", "las", "y", "del", "por", "con", "una", "para", "su"],
}


def toxicity_scores(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score, language) of every row, from the whole text.

    Null, empty and wordless texts get the score of a document without any filter response and the
    language null. An empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.response_table()
        for batch in batches:
            scores, languages = model.score(batch.column("text"), table)
            names = pa.array([*FUNCTION_WORDS, None]).take(pa.array(languages))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores), names], names=["doc_id", "score", "language"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double, language string")


def drop_toxic(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores below ``CUT``, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.response_table()
        for batch in batches:
            yield batch.filter(pa.array(model.score(batch.column(text_col), table)[0] < CUT))

    return docs.mapInArrow(run, docs.schema)


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> Model:
    """Fit on at most ``per_class`` documents of each class; ``labels`` has doc_id and a 0/1 ``label``.

    The model and those that calibrate it are trained side by side, each by a task of its own. Only weights and scores come
    back, so neither texts nor training take memory in Spark's driver. Rows of one class alone give every text that class;
    without rows, none is toxic.
    """
    runs = F.explode(F.array([F.lit(i) for i in range(CALIBRATION_FOLDS + 1)])).alias("run")
    # ranges are cut by a sample; with twice as many as there are runs, no two runs share one
    rows = labelled_rows(docs, labels, per_class).select("*", runs).repartitionByRange(2 * (CALIBRATION_FOLDS + 1), "run")
    trained = rows.groupBy("run").applyInArrow(_trained, _TRAINED_SCHEMA).orderBy("run").collect()
    model = pickle.loads(trained[-1]["model"]) if trained else Model()
    scored = sorted(row for run in trained for row in zip(run["rows"], run["raw"], run["languages"], run["labels"]))
    _, raw, languages, known = np.array(scored, float).reshape(-1, 4).T
    return model.settled(raw, languages.astype(np.int64), known.astype(np.int64))


_TRAINED_SCHEMA = "run int, rows array<long>, raw array<double>, languages array<long>, labels array<long>, model binary"


def _trained(sample: pa.Table) -> pa.Table:
    """Trains without the rows of calibration fold ``run`` and scores those, or trains on all rows in the last run."""
    sample = sample.sort_by([("place", "ascending"), ("doc_id", "ascending")])
    run, texts, labels = sample["run"][0].as_py(), sample["text"].combine_chunks(), sample["label"].to_numpy()
    model = Model()
    folds = np.random.default_rng(model.seed).permutation(len(labels)) % CALIBRATION_FOLDS
    own = np.flatnonzero(folds == run)
    raw, languages = np.zeros(len(own)), np.zeros(len(own), np.int64)
    if len(set(labels.tolist())) > 1:
        model.train(texts, labels, np.flatnonzero(folds != run))
        raw, languages = model._raw(texts.take(pa.array(own)), model.response_table())
    weights = pickle.dumps(model) if run == CALIBRATION_FOLDS else None
    values = [run], [own], [raw], [languages], [labels[own]], [weights]
    kinds = pa.int32(), pa.list_(pa.int64()), pa.list_(pa.float64()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()
    return pa.table([pa.array(v, k) for v, k in zip(values, kinds)], names=["run", "rows", "raw", "languages", "labels", "model"])


def fit_on_tables(spark: SparkSession, docs: DataFrame, tables_dir: str) -> Model:
    """Fit on the ``labels`` table, without the held-out fold."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(fold("doc_id", FOLDS) != HELD_OUT)
    return fit_toxicity(docs, labels.select("doc_id", F.col("toxic").alias("label")))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the whole ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    scores = toxicity_scores(docs, fit_on_tables(spark, docs, tables_dir))
    return scores.select(
        "doc_id", (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"), "language"
    )


@dataclass
class Texts:
    """Embedding rows of the words of several documents, each followed by empty places for the filters."""

    words: np.ndarray
    prefixes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    languages: np.ndarray


def _function_word_hashes() -> np.ndarray:
    rows = []
    for names in FUNCTION_WORDS.values():
        data = np.frombuffer("".join(names).encode(), np.uint8)
        ends = np.cumsum([len(n) for n in names])
        rows.append(span_hashes(data, ends - [len(n) for n in names], ends))
    return np.array(rows)


def prepared(texts: pa.Array) -> Iterator[Texts]:
    functions = _function_word_hashes()
    for found in letter_runs(texts):
        counts = np.diff(found.bounds)
        starts = found.bounds[:-1] + PADS * np.arange(len(counts))
        at = np.arange(len(found.hashes)) + np.repeat(PADS * np.arange(len(counts)), counts)
        heads = span_hashes(found.data, found.starts, np.minimum(found.ends, found.starts + PREFIX_BYTES))
        words, prefixes = (np.full(len(at) + PADS * len(counts), BUCKETS) for _ in range(2))
        words[at] = found.hashes % np.uint64(BUCKETS)
        prefixes[at] = (heads ^ np.uint64(1)) % np.uint64(BUCKETS)
        hits = np.zeros((len(functions) + 1, len(counts)))
        hits[-1] = 0.5  # no function word at all
        for i, known in enumerate(functions):
            hits[i] = np.diff(np.concatenate([[0], np.cumsum(np.isin(found.hashes, known))])[found.bounds])
        yield Texts(words, prefixes, starts, starts + np.maximum(counts, 1), hits.argmax(axis=0))


class Model:
    """The classifier's weights."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.seed = seed
        self.embeddings = rng.normal(0, 0.05, (BUCKETS + 1, SIZE)).astype(np.float32)
        self.embeddings[-1] = 0
        self.filters = {w: rng.normal(0, 0.3, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS}
        for kernel in self.filters.values():
            kernel[:, 0, :] = np.abs(kernel[:, 0, :]) + 0.3  # the first dimension starts as the log-odds of a word
        self.weights = np.full(len(WIDTHS) * FILTERS, 0.3)
        self.bias = -1.0
        self.shifts = np.zeros(len(FUNCTION_WORDS) + 1)

    def settled(self, raw: np.ndarray, languages: np.ndarray, labels: np.ndarray) -> Model:
        """Calibrate thresholds on the scores that models trained without a row give it; a single class needs no weights."""
        if len(set(labels.tolist())) < 2:
            self.weights[:], self.bias = 0, 5.0 if labels.any() else -5.0
        else:
            self._calibrate(raw, languages, labels)
        return self

    def train(self, texts: pa.Array, labels: np.ndarray, rows: np.ndarray) -> None:
        """Train on the texts numbered in ``rows``."""
        docs = []
        for part in prepared(texts):
            docs += [(part.words[a : b + PADS - 1].astype(np.int32), part.prefixes[a : b + PADS - 1].astype(np.int32)) for a, b in zip(part.starts, part.ends)]
        rng = np.random.default_rng(self.seed)
        self._start_from_log_odds([docs[i] for i in rows], labels[rows])
        sums = [np.full_like(x, 1e-2) for x in (self.embeddings, *self.filters.values(), self.weights)]
        for epoch in range(EPOCHS):
            for batch in np.array_split(rng.permutation(rows), max(1, len(rows) // 32)):
                self._step([docs[i] for i in batch], labels[batch], sums, 0.05 / (1 + epoch))

    def _start_from_log_odds(self, docs: list, labels: np.ndarray) -> None:
        seen = np.ones((2, BUCKETS + 1))
        for (words, prefixes), label in zip(docs, labels):
            seen[int(label), np.union1d(words, prefixes)] += 1
        odds = np.log(seen[1] / (labels.sum() + 2)) - np.log(seen[0] / (len(labels) - labels.sum() + 2))
        self.embeddings[:-1, 0] = odds[:-1] / 2

    def _step(self, docs: list, labels: np.ndarray, sums: list[np.ndarray], rate: float) -> None:
        grads = [np.zeros_like(k) for k in self.filters.values()]
        d_weights, d_bias, rows, row_grads = np.zeros_like(self.weights), 0.0, [], []
        for (words, prefixes), label in zip(docs, labels):
            x = self.embeddings[words] + self.embeddings[prefixes]
            tops, pooled = [], []
            for w, kernel in self.filters.items():
                size = len(x) - PADS + 1
                out = sum(x[j : j + size] @ kernel[j] for j in range(w))
                tops.append(out.argmax(axis=0))
                pooled.append(out.max(axis=0))
            pooled = np.maximum(np.concatenate(pooled), 0)
            error = 1 / (1 + np.exp(-np.clip(pooled @ self.weights + self.bias, -30, 30))) - label
            d_weights += error * pooled
            d_bias += error
            back = (error * self.weights * (pooled > 0)).reshape(len(WIDTHS), FILTERS)
            for k, (w, kernel) in enumerate(self.filters.items()):
                for j in range(w):
                    at = tops[k] + j
                    grads[k][j] += x[at].T * back[k]
                    change = kernel[j].T * back[k][:, None]
                    rows += [words[at], prefixes[at]]
                    row_grads += [change, change]
        rows, row_grads = np.concatenate(rows), np.concatenate(row_grads).astype(np.float32)
        distinct, which = np.unique(rows, return_inverse=True)
        d_rows = np.zeros((len(distinct), SIZE), np.float32)
        np.add.at(d_rows, which, row_grads)
        sums[0][distinct] += d_rows**2
        self.embeddings[distinct] -= rate * d_rows / np.sqrt(sums[0][distinct])
        self.embeddings[-1] = 0
        for weights, grad, total in zip([*self.filters.values(), self.weights], [*grads, d_weights], sums[1:]):
            total += grad**2
            weights -= (rate * grad / np.sqrt(total)).astype(weights.dtype)
        self.bias -= rate * d_bias / len(docs)

    def _calibrate(self, raw: np.ndarray, languages: np.ndarray, labels: np.ndarray) -> None:
        """Shift each language's scores so that ``CUT`` separates its classes best; few rows take the common shift."""
        common = _best_threshold(raw, labels)
        for i in range(len(self.shifts)):
            own = languages == i
            enough = own.any() and 10 <= labels[own].sum() <= own.sum() - 10
            self.shifts[i] = np.log(CUT / (1 - CUT)) - (_best_threshold(raw[own], labels[own]) if enough else common)

    def response_table(self) -> dict[int, np.ndarray]:
        """For each filter width the responses of every embedding row at each place of the filter."""
        return {w: np.stack([self.embeddings @ kernel[j] for j in range(w)]) for w, kernel in self.filters.items()}

    def _raw(self, texts: pa.Array, table: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        scores, languages = [np.zeros(0)], [np.zeros(0, np.int64)]
        for part in prepared(texts):
            bounds = np.stack([part.starts, part.ends], axis=1).reshape(-1)
            pooled = []
            for w, responses in table.items():
                size = len(part.words) - w + 1
                out = sum((r[part.words] + r[part.prefixes])[j : j + size] for j, r in enumerate(responses))
                pooled.append(np.maximum.reduceat(out, bounds, axis=0)[::2])
            scores.append(np.maximum(np.concatenate(pooled, axis=1), 0) @ self.weights + self.bias)
            languages.append(part.languages)
        return np.concatenate(scores), np.concatenate(languages)

    def score(self, texts: pa.Array, table: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """(score from 0 to 1, place of the guessed language in ``FUNCTION_WORDS``) of every text."""
        raw, languages = self._raw(texts, table)
        return 1 / (1 + np.exp(-np.clip(raw + self.shifts[languages], -30, 30))), languages


def _best_threshold(raw: np.ndarray, labels: np.ndarray) -> float:
    """The threshold with the highest F1, in the middle of the gap below it."""
    order = np.argsort(-raw, kind="stable")
    raw, hits = raw[order], np.cumsum(labels[order])
    f1 = 2 * hits / (np.arange(1, len(raw) + 1) + labels.sum())
    f1[:-1][raw[:-1] == raw[1:]] = -1
    best = int(f1.argmax())
    return float((raw[best] + raw[min(best + 1, len(raw) - 1)]) / 2)
