"""Text classifiers on held-out documents, and the cases that no training row covers."""

import os

import pytest

from fitforge.llm import quality, toxicity


@pytest.mark.parametrize(("scores", "label"), [(quality.document_quality, "quality"), (toxicity.document_toxicity, "toxic")])
def test_held_out_documents(spark, scores, label):
    tables = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = scores(spark, tables).where("held_out").join(labels, "doc_id").select("predicted", label).collect()
    assert sum(a == b for a, b in rows) >= 0.9 * len(rows) > 0


def test_toxic_documents_of_every_language(spark):
    tables = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    docs, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    found = toxicity.document_toxicity(spark, tables).where("held_out").join(labels, "doc_id").join(docs.select("doc_id", "lang"), "doc_id")
    for row in found.groupBy("lang").pivot("toxic", [0, 1]).avg("predicted").collect():
        assert row["1"] >= 0.75 and row["0"] <= 0.06, row


def test_odd_texts_and_single_class_training(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " \n"), (4, "word " * 40_000), (None, "!"), (4, "123")], "doc_id long, text string")
    labels = spark.createDataFrame([(4, 1), (9, 0), (None, 1), (2, None)], "doc_id long, label int")
    for fit, scores in ((quality.fit_quality, quality.quality_scores), (toxicity.fit_toxicity, toxicity.toxicity_scores)):
        model = fit(docs, labels)
        out = scores(docs, model).collect()
        assert len(out) == 6 and all(0 <= r.score <= 1 for r in out)
        assert scores(docs.limit(0), model).count() == 0
    clean = toxicity.fit_toxicity(docs, labels.where("label = 0 or doc_id = 4").selectExpr("doc_id", "0 AS label"))
    assert toxicity.drop_toxic(docs, clean).columns == docs.columns and toxicity.drop_toxic(docs, clean).count() == 6


def test_toxicity_is_trained_outside_the_driver(spark, monkeypatch):
    rows = [(i, ("foul" if i % 2 else "kind") + f" words number {i}") for i in range(60)]  # made up for the test
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) AS label")
    monkeypatch.setattr(toxicity, "prepared", None)  # in this process only; the tasks' workers have their own
    model = toxicity.fit_toxicity(docs, labels)
    assert all((r.score >= toxicity.CUT) == (r.doc_id % 2 == 1) for r in toxicity.toxicity_scores(docs, model).collect())
