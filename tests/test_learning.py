"""Classifier accuracy on held-out rows, segments against brute force, recommendations against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from fitforge.plans import learning as L
from fitforge.plans.exercise_catalog import exercise_catalog_history
from fitforge.plans.member_profiles import member_profiles_history


def test_classifier_held_out_accuracy(spark, dataset):
    folder, _ = dataset
    prof = member_profiles_history(spark, folder)
    known = prof.where(F.col("experience_level").isin(list(L.LEVELS)))
    train, test = known.randomSplit([0.8, 0.2], seed=3)
    pred = L.predict_levels(L.fit_experience_model(train), test)
    acc = pred.select(F.avg((F.col("predicted_level") == F.col("experience_level")).cast("double"))).first()[0]
    n = test.count()
    majority = test.groupBy("experience_level").count().agg(F.max("count")).first()[0] / n
    assert acc > 1 / 3
    assert acc >= majority - 0.05


def test_classifier_labels_only_unknown_levels(spark, dataset):
    folder, _ = dataset
    out = L.experience_level_classifier(spark, folder).collect()
    assert all(r["experience_level"] not in L.LEVELS for r in out)
    assert all(r["predicted_level"] in L.LEVELS and 0 < r["confidence"] <= 1 for r in out)


def test_segments_are_nearest_centres(spark, small):
    folder, _ = small
    model, out = L.fit_clusters(member_profiles_history(spark, folder), k=4)
    centres = np.array(model.stages[-1].clusterCenters())
    rows = out.select("segment", F.col("features")).collect()
    x = np.array([r["features"].toArray() for r in rows])
    nearest = np.argmin(((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (nearest == np.array([r["segment"] for r in rows])).all()


def test_recommendations_match_brute_force(spark, small):
    folder, _ = small
    k = 5
    got = L.exercise_recommendation(spark, folder, k=k).toPandas()
    cat = exercise_catalog_history(spark, folder).select("id", "category", "level", "complexity_score").toPandas()
    segs = got[["workout_type", "experience_level", "fitness_band"]].drop_duplicates()
    assert len(segs) > 0
    members = member_profiles_history(spark, folder).select("file_id", "line_no").count()
    assert len(got[["file_id", "line_no"]].drop_duplicates()) == members
    for _, s in segs.iterrows():
        cats = L.WORKOUT_CATEGORIES[s.workout_type]
        lvls = L.EXPERIENCE_LEVELS[s.experience_level]
        c = cat[cat.category.isin(cats) & cat.level.isin(lvls)].copy()
        c["score"] = -(c.complexity_score - L.BAND_TARGETS[s.fitness_band]).abs()
        want = list(c.sort_values(["score", "id"], ascending=[False, True]).id[:k])
        g = got[(got.workout_type == s.workout_type) & (got.experience_level == s.experience_level)
                & (got.fitness_band == s.fitness_band)]
        for _, member in g.groupby(["file_id", "line_no"]):
            assert list(member.sort_values("rank").exercise_id) == want


def test_models_read_profiles_stored_once(spark, small):
    folder, _ = small
    for query in (L.experience_level_classifier, L.member_profile_clusters):
        files = query(spark, folder).inputFiles()
        assert files and not any("member_rows" in f for f in files), query.__name__
