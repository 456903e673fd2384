"""What the jobs leave behind: snapshots, quarantine tables, histories and warnings."""

import pytest

from fitforge.operators.combine import alerted
from fitforge.plans import catalog_reports, exercise_catalog, member_profiles
from fitforge.sources.tables import Tables


def test_snapshot_holds_every_record(spark, small, tmp_path):
    meta = catalog_reports.exercise_snapshot_build(spark, small[0], str(tmp_path)).first()
    (written,) = tmp_path.iterdir()
    assert spark.read.json(f"{written}/exercises").count() == meta.total_exercises == Tables(spark, small[0]).exercise_feed.count()


@pytest.mark.parametrize("job", [exercise_catalog.exercise_quarantine, member_profiles.member_quarantine])
def test_quarantine_tables(spark, small, tmp_path, job):
    found = job(spark, small[0], f"{tmp_path}/rows")
    assert spark.read.parquet(f"{tmp_path}/rows").count() == found.count() > 0


def test_failed_checks_warn(spark):
    checks = spark.createDataFrame([("a", 0, True), ("b", 2, False)], "check string, failures long, passed boolean")
    with pytest.warns(UserWarning, match="checks failed: b"):
        assert alerted(checks).count() == 2
