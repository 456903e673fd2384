"""Collocations against plain counting, and the promise of the summaries."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from fitforge.llm import phrases


def plain_collocations(rows, top=2000):
    counts, totals = {}, Counter()
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            own.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, own in counts.items():
        best = []
        for phrase, a in own.items():
            if len(phrase) == 1 or a < 10:
                continue
            if len(phrase) == 2 and any(100 * f >= 50 * a and f >= 10 and phrase in (p[:2], p[1:]) for p, f in own.items() if len(p) == 3):
                continue
            score, _, left, right = min((10**6 * a * a // (own[phrase[:k]] * own[phrase[k:]]), k, own[phrase[:k]], own[phrase[k:]]) for k in range(1, len(phrase)))
            best.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, totals[lang], -score


def test_collocations(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BUFFER", 500)
    rng = random.Random(7)
    pieces = ["New York", "new  york city", "the", "é", "of the", "a", "b", "Ünder", "\t", ", ", ". ", "\n", "\x0b", "x;y", "zz!", "漢 字", " "]
    rows = [(rng.choice(["en", "de", None, "und"]), " ".join(rng.choice(pieces) for _ in range(rng.randrange(60)))) for _ in range(300)]
    rows += [("en", None), ("fr", ""), (None, " . "), ("xx", "one two"), ("en", "a " * 20_000), ("en", "same text here"), *[("en", "same text here")] * 12]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, phrase int")
    assert sorted(map(tuple, phrases.collocations(docs, F.col("lang"), F.col("text")).collect())) == sorted(plain_collocations(rows))
    few = phrases.collocations(docs, F.col("lang"), F.col("text"), top=3)
    assert sorted(map(tuple, few.collect())) == sorted(plain_collocations(rows, 3))
    assert phrases.collocations(docs.limit(0), F.col("lang"), F.col("text")).count() == 0


def test_frequent_keys_survive_a_full_summary():
    rng = np.random.default_rng(3)
    keys = np.concatenate([rng.integers(1000, 200_000, 90_000), np.repeat(np.arange(300), 30)]).astype(np.uint32)
    rng.shuffle(keys)
    summary = phrases.Summary(len(keys) // 30 + 1)
    for part in np.array_split(keys, 40):
        summary.add(*np.unique(part, return_counts=True))
        summary.merge()
    assert summary.taken and set(range(300)) <= set(summary.reaching(30).tolist())
    assert len(summary.keys) <= summary.capacity
