"""Entity groups and near-duplicate names against brute-force SQL."""

from __future__ import annotations

from compare import assert_same

from fitforge.plans import exercise_catalog_sql as Q
from fitforge.plans import similarity as S


def test_entity_groups(spark, dataset):
    folder, con = dataset
    assert_same(S.exercise_entity_groups(spark, folder), con, Q.ENTITY_GROUPS_SQL)


def test_near_duplicate_names_exact(spark, dataset):
    folder, con = dataset
    assert_same(S.exercise_near_duplicate_names(spark, folder), con, Q.NEAR_DUPLICATE_NAMES_SQL)


def test_similar_pairs_on_odd_rows(spark):
    # made-up names for the test: reordered words, repeated spaces, empty and blank names
    rows = [("a", "bench press"), ("b", "press  bench"), ("c", "incline bench press"),
            ("d", ""), ("e", "   "), ("f", "a b c d e"), ("g", "a b c d"), ("h", None)]
    df = spark.createDataFrame(rows, "id string, name string")
    got = {(r.id_a, r.id_b): r.similarity for r in S.similar_pairs(df, 0.8).collect()}
    assert got == {("a", "b"): 1.0, ("f", "g"): 0.8}


def test_connected_groups_chain(spark):
    # made-up edges for the test: a chain a-x-b-y-c and a lone id d
    edges = spark.createDataFrame([("c", "y"), ("b", "y"), ("b", "x"), ("a", "x"), ("d", "z")],
                                  "id string, name string")
    got = {r.id: r.group_id for r in S.connected_groups(edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d"}


def test_similar_pairs_match_brute_force(spark):
    import random
    from fractions import Fraction
    rnd = random.Random(7)
    vocab = [f"w{i}" for i in range(12)]
    # made-up names for the test: word sets of 1-6 words, one very frequent word, repeated names
    names = []
    for i in range(160):
        words = rnd.sample(vocab, rnd.randint(1, 6))
        if i % 3 == 0:
            words.append("common")
        names.append((f"id{i:03d}", " ".join(words)))
    names += [("dup1", names[0][1]), ("dup2", names[0][1])]
    df = spark.createDataFrame(names, "id string, name string")
    for threshold in (0.34, 0.5, 0.8, 1.0):
        t = Fraction(threshold).limit_denominator(10_000)
        sets = {k: set(v.split()) for k, v in names}
        expect = {}
        for ka, wa in sets.items():
            for kb, wb in sets.items():
                if ka < kb and Fraction(len(wa & wb), len(wa | wb)) >= t:
                    expect[(ka, kb)] = len(wa & wb) / len(wa | wb)
        got = {(r.id_a, r.id_b): r.similarity for r in S.similar_pairs(df, threshold).collect()}
        assert got.keys() == expect.keys(), threshold
        assert all(abs(got[p] - expect[p]) < 1e-12 for p in got)
