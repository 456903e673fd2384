"""The exercise stages and catalog against reference SQL on the test tables."""

from __future__ import annotations

import pytest
from compare import assert_same

from fitforge.plans import exercise_catalog as E
from fitforge.plans import exercise_catalog_sql as Q


@pytest.mark.parametrize("fn,sql", [
    (E.exercise_validate, Q.VALIDATED_EXERCISES_SQL),
    (E.exercise_text_clean, Q.CLEANED_EXERCISES_SQL),
    (E.muscle_group_normalize, Q.NORMALIZED_MUSCLES_SQL),
    (E.exercise_enrich, Q.ENRICHED_EXERCISES_SQL),
    (E.exercise_strict_filter, Q.STRICT_EXERCISES_SQL),
])
def test_row_stages(spark, dataset, fn, sql):
    folder, con = dataset
    assert_same(fn(spark, folder), con, sql)


def test_catalog_history(spark, dataset):
    folder, con = dataset
    from pyspark.sql import functions as F
    cat = E.exercise_catalog_history(spark, folder)
    cat = cat.withColumn("scraped_at", F.when(F.col("scraped_at") != F.col("processed_at"), F.col("scraped_at")))
    assert_same(cat, con, Q.CATALOG_SQL, drop=("processed_at",))
    assert cat.select("processed_at").distinct().count() == 1


def test_run_stats_and_quarantine(spark, dataset):
    folder, con = dataset
    assert_same(E.exercise_run_stats(spark, folder), con, Q.RUN_STATS_SQL)
    assert_same(E.exercise_quarantine(spark, folder), con, Q.QUARANTINE_SQL)


def test_quality_checks_pass(spark, dataset):
    folder, _ = dataset
    rows = {r["check"]: r for r in E.catalog_quality_checks(spark, folder).collect()}
    assert len(rows) == 7
    for name in ("level_allowed", "category_allowed", "duplicate_id", "duplicate_name",
                 "lineage_present", "stats_consistent"):
        assert rows[name]["passed"], name
