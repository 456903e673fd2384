"""All stages of the corpus pipeline on made-up documents."""

import corpus_pipeline
from tests.llm.brute import edited, made_up_words


def test_all_stages(spark, tmp_path):
    text = lambda seed, count=80: " ".join(made_up_words(seed, count))
    item = made_up_words(1, 50)
    rows = [(i, text(100 + i) + "\nshared footer", "en", "a") for i in range(30)]
    near = made_up_words(2, 200)
    rows += [(100 + i, " ".join(edited(near, i, 2)), "en", f"s{i}") for i in range(5)]
    rows += [(200, text(3) + " " + " ".join(item) + " " + text(4), "en", "b"), (None, text(5) + " " + " ".join(item), None, "c")]
    rows += [(300, None, "en", None), (301, "", None, "d"), (302, text(6), "de", None), (302, text(6), "de", None), (None, text(7), "fr", "e")]
    names = "doc_id long, text string, lang string, source string, n_chars long, text_hash string, kept_lines string, n_removed string, key string"
    docs = spark.createDataFrame([(*r, len(r[1] or ""), "mine", "mine", "mine", "mine") for r in rows], names)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, " ".join(item))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0), (2, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = [r.doc_id for r in out]
    assert sorted(i for i in ids if i is not None) == [*range(30), 100, 300, 301, 302]
    assert ids.count(None) == 1  # the other one holds the benchmark item
    assert not any("shared footer" in r.decoded for r in out)
    stages = dict(corpus_pipeline.STAGES)
    for name in list(stages)[:-1]:
        assert stages[name](spark, docs, str(tmp_path)).columns == docs.columns
