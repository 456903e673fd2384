"""Operator cases on small inline rows, including odd values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fitforge.context import RunContext
from fitforge.functions.numbers import bucketize, parse_decimal, round_half_even
from fitforge.functions.text import clean_text
from fitforge.plans import exercise_catalog as EC
from fitforge.plans import member_rules as MR
from fitforge.sources.exercises import FEED_COLUMNS, RECORD_SCHEMA

FEED_SCHEMA = "file_id bigint, pos int, " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in RECORD_SCHEMA.fields)


def feed(spark, records):
    rows = []
    for i, r in enumerate(records):
        rows.append(tuple([r.get("file_id", 1), r.get("pos", i)] + [r.get(c) for c in FEED_COLUMNS[2:]]))
    return spark.createDataFrame(rows, FEED_SCHEMA)


def catalog(spark, records, ctx=None):
    listing = spark.createDataFrame([(1, "landing/exercise-api-dump/a.json", None)],
                                    "file_id bigint, file_path string, modified_at timestamp")
    snaps = spark.createDataFrame([], "file_id bigint, metadata struct<source:string,scraped_at:string>")
    return EC.build_catalog(feed(spark, records), listing, snaps, ctx)


BENCH = {"id": "barbell_bench_press_1", "name": "Barbell Bench Press", "level": "intermediate",
         "equipment": "barbell", "primaryMuscles": ["chest"], "secondaryMuscles": ["triceps", "shoulders"],
         "instructions": ["Step 1...", "Step 2...", "Step 3...", "Step 4..."]}


def test_golden_record(spark):
    st = catalog(spark, [BENCH])
    r = st.catalog.first()
    assert r["name"] == "barbell bench press" and r["category"] == "strength"
    assert r["all_muscles"] == ["chest", "triceps", "shoulders"] and r["muscle_count"] == 3
    assert r["exercise_type"] == "compound" and r["difficulty_score"] == 2 and r["instruction_count"] == 4
    assert r["complexity_score"] == pytest.approx(2.4) and r["requires_equipment"] is True
    assert r["movement_type"] == "push" and r["data_source"] == "ExerciseDB"


def test_valid_rows_kept_and_invalid_level_corrected(spark):
    recs = [dict(BENCH), dict(BENCH, id="pull_up_1", name="Pull-Up", level="master")]
    out = {r["id"]: r for r in catalog(spark, recs).catalog.collect()}
    assert set(out) == {"barbell_bench_press_1", "pull_up_1"}
    assert out["pull_up_1"]["level"] == "intermediate"


def test_category_checked_before_cleaning(spark):
    r = catalog(spark, [dict(BENCH, category=" Cardio")]).catalog.first()
    assert r["category"] == "strength"


def test_text_cleaning_unicode_space_and_case(spark):
    # made-up names for the test: padded with Unicode spaces, upper-case accents
    df = spark.createDataFrame([("　 ÉLÉVATION  Mollets\t\n",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(clean_text(F.col("s"))).collect()]
    assert got == ["élévation  mollets", "", None]


def test_muscle_normalization_drops_nulls_and_recodes(spark):
    r = catalog(spark, [dict(BENCH, primaryMuscles=["Abs", None, "quads"], secondaryMuscles=["LATS", "abs"])]) \
        .catalog.first()
    assert r["primaryMuscles"] == ["abdominals", "quadriceps"]
    assert r["secondaryMuscles"] == ["lats", "abdominals"]
    assert r["all_muscles"] == ["abdominals", "quadriceps", "lats"]


def test_compound_and_isolation(spark):
    recs = [dict(BENCH), dict(BENCH, id="curl_1", name="Curl", primaryMuscles=["biceps"], secondaryMuscles=[])]
    out = {r["id"]: r["exercise_type"] for r in catalog(spark, recs).catalog.collect()}
    assert out == {"barbell_bench_press_1": "compound", "curl_1": "isolation"}


def test_movement_types(spark):
    recs = [dict(BENCH), dict(BENCH, id="p", name="Pull-Up"), dict(BENCH, id="r", name="Running", category="cardio"),
            dict(BENCH, id="t", name="Medicine ball throw"), dict(BENCH, id="s", name="Squat")]
    out = {r["id"]: r["movement_type"] for r in catalog(spark, recs).catalog.collect()}
    assert out == {"barbell_bench_press_1": "push", "p": "pull", "r": "cardio", "t": "pull", "s": "other"}


def test_complexity_and_equipment_flags(spark):
    recs = [dict(BENCH, id="a", name="a", level="beginner", instructions=["x", "y"], equipment=None),
            dict(BENCH, id="b", name="b", equipment=""), dict(BENCH, id="c", name="c", equipment=" Body Only")]
    out = {r["id"]: r for r in catalog(spark, recs).catalog.collect()}
    assert out["a"]["complexity_score"] == pytest.approx(1.2) and out["a"]["requires_equipment"] is False
    assert out["b"]["requires_equipment"] is True and out["c"]["requires_equipment"] is False


def test_duplicates_keep_first_by_id_then_name(spark):
    recs = [dict(BENCH, pos=0), dict(BENCH, pos=1, name="Other"), dict(BENCH, pos=2, id="other_id")]
    st = catalog(spark, recs)
    assert [r["pos"] for r in st.catalog.collect()] == [0]
    stats = EC.run_stats(st).first()
    assert (stats["total"], stats["valid"], stats["invalid"], stats["duplicates_removed"]) == (3, 3, 0, 2)


def test_dropped_by_id_never_removes_by_name(spark):
    # row 1 loses the id step; its name must not remove row 2
    recs = [dict(BENCH, pos=0, id="a", name="x"), dict(BENCH, pos=1, id="a", name="y"),
            dict(BENCH, pos=2, id="b", name="y")]
    assert sorted(r["id"] for r in catalog(spark, recs).catalog.collect()) == ["a", "b"]


def test_statistics_and_empty_input(spark):
    st = catalog(spark, [])
    assert st.catalog.count() == 0 and len(st.catalog.columns) == len(EC.CATALOG_COLUMNS)
    s = EC.run_stats(st).first()
    assert (s["total"], s["valid"], s["invalid"], s["duplicates_removed"], s["fields_cleaned"]) == (0, 0, 0, 0, 5)


def test_lineage_columns(spark):
    ctx = RunContext()
    r = catalog(spark, [BENCH], ctx).catalog.first()
    assert r["processed_at"] == ctx.processed_at and r["scraped_at"] == ctx.processed_at


def test_missing_id_or_name_quarantined(spark):
    recs = [dict(BENCH, id=None), dict(BENCH, name=None, id="x"), dict(BENCH, id=None, name=None)]
    got = sorted(tuple(r["reasons"]) for r in EC.quarantine(catalog(spark, recs)).collect())
    assert got == [("missing_id",), ("missing_id", "missing_name"), ("missing_name",)]


def test_result_independent_of_partitioning(spark):
    recs = [dict(BENCH, pos=i, id=f"id{i % 7}", name=f"n{i % 5}") for i in range(60)]
    one = sorted(r["pos"] for r in catalog(spark, recs).catalog.collect())
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        assert sorted(r["pos"] for r in catalog(spark, recs).catalog.collect()) == one
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_half_even_rounding_and_division_by_zero(spark):
    df = spark.createDataFrame([(0.125, 1.0, 0.0), (1.005, 3.0, 2.0)], "x double, a double, b double")
    got = df.select(round_half_even(F.col("x")).alias("r"),
                    round_half_even(F.try_divide("a", "b")).alias("d")).collect()
    assert got[0]["r"] == 0.12 and got[0]["d"] is None
    assert got[1]["r"] == 1.0 and got[1]["d"] == 1.5


def test_decimal_parsing_odd_values(spark):
    vals = [" 70 ", "1,75", "NA", "-", "?", "1e3", "+2.5", "nan", "Infinity", "1.5d", " 12 ", ""]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(parse_decimal(F.col("s"))).collect()]
    assert got == [70.0, None, None, None, None, 1000.0, 2.5, None, None, None, 12.0, None]


def test_buckets_left_closed_null_last(spark):
    df = spark.createDataFrame([(18.5,), (24.99,), (30.0,), (None,)], "b double")
    got = [r[0] for r in df.select(bucketize(F.col("b"), (18.5, 25, 30),
                                             ("under", "normal", "over", "obese"))).collect()]
    assert got == ["normal", "normal", "obese", "obese"]


def test_member_recode_and_rules(spark):
    df = spark.createDataFrame([(" MALE ", "2", 30.0, 70.0, 1.75, 22.9, 180.0, 140.0),
                                ("f", "2.0", 130.0, 70.0, 175.0, 22.9, 180.0, None)],
                               "gender string, experience_level string, age double, weight_kg double, "
                               "height_m double, bmi double, max_bpm double, avg_bpm double")
    rec = MR.recode_texts(df).collect()
    assert rec[0]["gender"] == "M" and rec[0]["experience_level"] == "intermediate"
    assert rec[1]["gender"] == "F" and rec[1]["experience_level"] == "2.0"
    fails = [r[0] for r in df.select(MR.failed_rules(df)).collect()]
    assert fails == [[], ["age_range", "height_range", "avg_bpm_range"]]


def test_sequence_index_is_consecutive_across_partitions(spark):
    from fitforge.operators.ordering import with_sequence_index
    # Repeated sort keys and a null key; the unique id breaks ties.
    rows = [(i, (i * 7) % 13 if i % 11 else None) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, k int").repartition(7)
    got = with_sequence_index(df, [F.col("k").asc_nulls_first(), F.col("id")]).collect()
    expect = sorted(rows, key=lambda r: (r[1] is not None, r[1] if r[1] is not None else 0, r[0]))
    by_seq = sorted(got, key=lambda r: r["seq"])
    assert [r["seq"] for r in by_seq] == list(range(len(rows)))
    assert [(r["id"], r["k"]) for r in by_seq] == expect
