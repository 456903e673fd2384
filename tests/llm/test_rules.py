"""Text counts against plain Python, the binomial bound against exact fractions, and the promise on false rejections."""

import random
import re
from collections import Counter
from fractions import Fraction
from math import comb

from fitforge.llm import rules
from tests.llm.brute import made_up_words


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often, covered = Counter(runs), set()
    for i, run in enumerate(runs):
        if often[run] > 1:
            covered |= {i, i + 1, i + 2}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def test_counts(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\t", "a", "a b", "a a a", "a b c a b c", "x\n\nx\n x\nx\r", "é🙂 | # <b> c\x0bd", "long " * 60_000]
    texts += ["".join(rng.choice(["a ", "b ", "c", "\n", "d e f ", "&", " ", "\x1c"]) for _ in range(rng.randrange(80))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "mine", 1) for i, t in enumerate(texts)], "doc_id long, text string, words string, n_words int")
    out = rules.text_counts(docs)
    assert out.columns.count("n_words") == 1 and "words" in out.columns
    for r in out.collect():
        want = plain_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
    assert rules.text_counts(docs.limit(0)).count() == 0


def test_binomial_tail(spark):
    cases = [(k, n) for n in (0, 1, 5, 19, 20, 60, 700, 5000) for k in (0, 1, 3, 8, 19, 60, 95) if k <= n]
    out = spark.createDataFrame(cases, "k long, n long").withColumn("p", rules.binomial_tail(rules.F.col("k"), rules.F.col("n"), 0.02))
    rate = Fraction(1, 50)
    for k, n, p in out.collect():
        exact = float(sum(comb(n, i) * rate**i * (1 - rate) ** (n - i) for i in range(k + 1)))
        assert p == 1 if k >= n / 50 else abs(p - exact) <= 1e-9 * exact
    assert spark.createDataFrame([(19_000_000, 10**9)], "k long, n long").select(rules.binomial_tail(rules.F.col("k"), rules.F.col("n"), 0.02)).first()[0] < 1e-50


def test_cutoffs_reject_bad_texts_and_keep_to_the_risk(spark):
    rng, rows, labels = random.Random(5), [], []
    for i in range(3600):
        lang = "big" if i < 3000 else "small" if i < 3100 else "none" if i < 3550 else None
        bad = i % 6 == 0
        words = [w + "#$" * bad + "!" * (rng.random() < 0.02) for w in made_up_words(i, 60 + i % 50)]
        rows.append((i, lang, " ".join(words), 0.5))
        if lang != "none":
            labels.append((i, int(not bad)))
    labels += [(None, 1), (1, None), (3, 0), (3, 1), (10**6, 1)]
    rows += [(5000, "big", None, 0.5), (None, "big", rows[0][2], 0.5), (None, "big", rows[1][2], 0.5)]
    counted = rules.text_counts(spark.createDataFrame(rows, "doc_id long, lang string, text string, kept double"))
    cutoffs = rules.proven_cutoffs(counted, spark.createDataFrame(labels, "doc_id long, quality int"), "lang")
    found = {r.stratum: r for r in cutoffs.collect()}
    assert found.keys() == {"big"}  # a hundred documents prove nothing
    assert 0 <= found["big"].n_rejected <= 0.02 * found["big"].n_tested
    out = rules.with_verdicts(counted, cutoffs, "lang").collect()
    assert len(out) == len(rows)
    kept = {r.doc_id: r.kept for r in out if r.doc_id is not None}
    good = [i for i in range(3000) if i % 6]
    assert not any(kept[i] for i in range(0, 3000, 6)) and sum(not kept[i] for i in good) <= 0.03 * len(good)
    assert all(kept[i] for i in range(3000, 3600)) and not kept[5000]
    assert sorted(r.kept for r in out if r.doc_id is None) == [False, True]
    assert rules.proven_cutoffs(counted.limit(0), spark.createDataFrame([], "doc_id long, quality int"), "lang").count() == 0
