"""Near-duplicate components against a comparison of every pair."""

import random

from fitforge.llm.components import connected_components
from fitforge.llm.minhash import near_duplicates
from tests.llm.brute import components, edited, made_up_words


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def linked(a, b):
    return bool(a and b) and 100 * len(a & b) >= 75 * len(a | b)


def check(spark, rows, schema="doc_id long, text string"):
    out = near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert len(out) == len(rows)
    texts = {}
    for row in rows:
        if row[0] is not None:
            texts.setdefault(row[0], []).append(shingles(row[1]))
    want = components(texts, lambda a, b: any(linked(x, y) for x in texts[a] for y in texts[b]))
    for r in out:
        if r.doc_id is None:
            assert (r.component_id, r.kept) == (None, True)
        else:
            assert (r.component_id, r.kept) == (want[r.doc_id], want[r.doc_id] == r.doc_id)
            assert r.n_shingles in {len(s) for s in texts[r.doc_id]}


def test_families_of_near_copies(spark):
    rng, rows = random.Random(5), []
    for family in range(12):
        base = made_up_words(family, rng.choice([8, 40, 120, 300]))
        for copy in range(rng.choice([2, 10, 30])):
            rows.append((len(rows), " ".join(edited(base, 1000 * family + copy, rng.randrange(1 + len(base) // 12)))))
    passage = " ".join(made_up_words(99, 30))
    rows += [(1000 + i, passage + " " + " ".join(made_up_words(2000 + i, 60))) for i in range(40)]
    rng.shuffle(rows)
    check(spark, rows)


def test_large_group_with_outliers(spark):
    """More near copies than a rare shingle may have, many of them similar to none, and a second version with its own copies."""
    base = made_up_words(3, 150)
    second = edited(base, 4, 6)
    rows = [(i, " ".join(edited(second if i % 3 == 0 else base, 100 + i, i % 12)[i % 7 :])) for i in range(400)]
    random.Random(6).shuffle(rows)
    check(spark, rows)


def test_odd_rows(spark):
    long_text = " ".join(made_up_words(1, 30_000))
    rows = [
        (1, None), (2, ""), (3, " \n\t "), (4, "One two"), (5, "one  TWO"), (6, "one two three"), (7, "É a b c d e"),
        (8, "é a b c d e"), (9, long_text), (10, long_text + " end"), (11, "one two"), (11, long_text), (12, "same"), (12, "same"),
        (None, "one two"), (None, None), (-3, "same"),
    ]
    check(spark, [(*r, "x", 1) for r in rows], "doc_id long, text string, component_id string, kept int")


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_few_links_take_few_tasks(spark):
    """However many partitions a shuffle has, a short chain of links is not spread over all of them."""
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        found = connected_components(spark.createDataFrame([(i, i + 1) for i in range(50)], "a long, b long"))
        members = found.select("node", "component").rdd.glom().collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert {tuple(r) for part in members for r in part} == {(i, 0) for i in range(51)}
    assert len(members) < 40
