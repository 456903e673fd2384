"""Linked vectors against a comparison of every pair, and the laws of shards."""

from collections import Counter

import numpy as np

from fitforge.llm import vectors
from fitforge.llm.shards import shard_documents
from tests.llm.brute import components


def test_links_of_vectors(spark, monkeypatch):
    rng = np.random.default_rng(4)
    monkeypatch.setattr(vectors, "LEAF", 150)
    rows = [(i, rng.normal(size=16).tolist(), i % 2) for i in range(400)]
    for family in range(6):
        base = rng.normal(size=16)
        rows += [(1000 + 100 * family + i, (base + rng.normal(size=16) * 0.12).tolist(), 1) for i in range(40)]
    rows += [(5000 + i, rows[0][1], 0) for i in range(30)]
    odd = [None, [], [0.0] * 16, [1.0, None] * 8, [float("nan")] * 16, [float("inf")] * 16]
    rows += [(6000 + i, v, 0) for i, v in enumerate(odd)] + [(7000, rows[0][1], None), (7001, [1.0, 2.0], 0), (7002, [1.0, 2.0], 0)]
    units = {i: (label, np.array(v) / np.linalg.norm(v)) for i, v, label in rows if label is not None and v and v not in odd and all(np.isfinite(np.array(v, float)))}
    linked = lambda a, b: a in units and b in units and units[a][0] == units[b][0] and units[a][1].shape == units[b][1].shape and units[a][1] @ units[b][1] >= 0.93
    want = components([r[0] for r in rows], linked)
    out = {r.vec_id: r for r in vectors.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert len(out) == len(rows)
    for i in want:
        assert (out[i].component_id, out[i].kept) == (want[i], want[i] == i)
        assert out[i].n_links == sum(linked(i, j) for j in want if j != i)
    assert vectors.linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_links_of_many_vectors_of_one_direction(spark, monkeypatch):
    monkeypatch.setattr(vectors, "LEAF", 100)
    monkeypatch.setattr(vectors, "DEPTH", 3)  # no number of splits parts them
    rows = [(i, [0.0, i + 1.0, 0.0], 0) for i in range(450)] + [(1000, [1.0, 0.0, 0.0], 0)]
    out = vectors.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {(r.component_id, r.n_links) for r in out if r.vec_id < 1000} == {(0, 449)}
    assert [(r.component_id, r.n_links) for r in out if r.vec_id == 1000] == [(1000, 0)]


def test_shards_are_even_and_keep_copies_together(spark):
    rows = [(i, f"text {i}") for i in range(300)] + [(1000 + i, "hot") for i in range(150)] + [(2000 + i, f"pair {i // 3}") for i in range(60)]
    rows += [(None, None), (None, ""), (7, "text 7"), (7, "text 7")]
    out = shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), shards=10).collect()
    sizes = Counter(r.shard for r in out)
    assert len(out) == len(rows) and len(sizes) == 10 and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in out} == {(s, i) for s, n in sizes.items() for i in range(n)}
    apart = [len({r.shard for r in out if r.doc_id in range(2000 + i, 2003 + i)}) for i in range(0, 60, 3)]
    assert apart.count(1) >= 18 and len({r.shard for r in out if 1000 <= (r.doc_id or 0) < 1150}) <= 6
    assert shard_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_small_groups_stay_together_beside_a_hot_text(spark):
    rows = [(i, "hot") for i in range(1600)] + [(10_000 + i, f"text {i // 5}") for i in range(1500)] + [(20_000 + i, f"own {i}") for i in range(1900)]
    homes, sizes = {}, Counter()
    for r in shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), shards=40).collect():
        sizes[r.shard] += 1
        if 10_000 <= r.doc_id < 20_000:
            homes.setdefault((r.doc_id - 10_000) // 5, set()).add(r.shard)
    assert set(sizes.values()) == {125}
    assert len(homes) == 300 and sum(len(shards) > 1 for shards in homes.values()) <= 15
