"""Envelope and CSV readers, JSON and CSV writers, round trips."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from fitforge.sources.exercises import read_envelopes
from fitforge.sources.members import read_member_csv


def test_envelope_wrong_type_field_becomes_null_alone(spark):
    d = tempfile.mkdtemp(prefix="envelope-")
    doc = {"metadata": {"source": "api", "total_exercises": "many", "scraped_at": "2024-01-01 10:00:00"},
           "exercises": [
               {"id": "a", "name": "A", "primaryMuscles": "chest", "secondaryMuscles": ["triceps"]},
               {"id": "b", "name": "B", "primaryMuscles": ["back"], "extra": 1}]}
    with open(os.path.join(d, "f.json"), "w", encoding="utf-8") as fh:
        json.dump(doc, fh, indent=2)
    rows = {r["id"]: r for r in read_envelopes(spark, d).collect()}
    assert rows["a"]["primaryMuscles"] is None and rows["a"]["secondaryMuscles"] == ["triceps"]
    assert rows["b"]["primaryMuscles"] == ["back"] and rows["b"]["pos"] == 1
    assert rows["a"]["metadata"]["total_exercises"] is None and rows["a"]["metadata"]["source"] == "api"


def test_envelope_without_records(spark):
    d = tempfile.mkdtemp(prefix="envelope-")
    with open(os.path.join(d, "f.json"), "w") as fh:
        json.dump({"metadata": {"source": "api"}}, fh)
    assert read_envelopes(spark, d).count() == 0


def test_member_csv_header_names_and_line_numbers_across_splits(spark):
    d = tempfile.mkdtemp(prefix="members-")
    lines = ["Age,Gender,Weight (kg),Height (m),Workout_Frequency (days/week)"]
    lines += [f"{20 + i % 50},Male,{60 + i % 30}.5,1.{70 + i % 20},3" for i in range(5000)]
    with open(os.path.join(d, "m.csv"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        df = read_member_csv(spark, d)
        assert df.rdd.getNumPartitions() > 1
        rows = df.select("line_no", "age", "weight_kg", "workout_frequency_days_week").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(r["line_no"] for r in rows) == list(range(1, 5001))
    for r in rows:
        i = r["line_no"] - 1
        assert r["age"] == str(20 + i % 50) and r["weight_kg"] == f"{60 + i % 30}.5"
