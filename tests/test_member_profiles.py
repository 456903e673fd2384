"""The member stages and profile table against reference SQL."""

from __future__ import annotations

import pytest
from compare import assert_same
from pyspark.sql import Observation

from fitforge.plans import exercise_catalog
from fitforge.plans import member_profiles as M
from fitforge.plans import member_profiles_sql as Q


@pytest.mark.parametrize("fn,sql", [
    (M.member_typed_read, Q.TYPED_MEMBERS_SQL),
    (M.member_validate, Q.VALIDATED_MEMBERS_SQL),
    (M.member_text_recode, Q.RECODED_MEMBERS_SQL),
    (M.member_enrich, Q.ENRICHED_MEMBERS_SQL),
    (M.member_most_recent, Q.MOST_RECENT_SQL),
])
def test_row_stages(spark, dataset, fn, sql):
    folder, con = dataset
    assert_same(fn(spark, folder), con, sql)


def test_profiles(spark, dataset):
    folder, con = dataset
    prof = M.member_profiles_history(spark, folder)
    assert_same(prof, con, Q.PROFILES_SQL, drop=("processed_at",))


def test_stats_quarantine_checks(spark, dataset):
    folder, con = dataset
    assert_same(M.member_run_stats(spark, folder), con, Q.RUN_STATS_SQL)
    assert_same(M.member_quarantine(spark, folder), con, Q.QUARANTINE_SQL)
    rows = {r["check"]: r for r in M.member_quality_checks(spark, folder).collect()}
    assert len(rows) == 6
    for name in ("range_rules", "duplicate_profile", "lineage_present", "stats_consistent"):
        assert rows[name]["passed"], name


def test_counts_of_the_one_run(spark, small):
    folder, con = small
    for validate, table in ((M.member_validate, "member_rows"), (exercise_catalog.exercise_validate, "exercise_feed")):
        counts = Observation()
        kept = len(validate(spark, folder, counts).collect())
        assert counts.get == {"rows_in": con.execute(f"select count(*) from {table}").fetchone()[0], "rows_kept": kept}


def test_chosen_columns_give_the_same_profiles(spark, small):
    folder, _ = small
    some = M.member_profiles_history(spark, folder, columns=["bmi", "max_bpm", "avg_bpm"]).drop("processed_at")
    assert some.columns == ["file_id", "line_no", "max_bpm", "avg_bpm", "bmi", "bmi_category", "heart_rate_reserve", "data_source"]
    whole = M.member_profiles_history(spark, folder).select(some.columns)
    assert some.count() == whole.count() and some.exceptAll(whole).isEmpty()
