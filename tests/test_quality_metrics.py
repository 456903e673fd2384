"""The quality stream against the same figures from whole tables and from SQL."""

from compare import assert_same

from fitforge.plans.landing_reports_sql import DAILY_FAILURES_SQL
from fitforge.session import work_dir
from fitforge.sources.tables import Tables
from fitforge.streaming import quality_metrics as Q
from fitforge.streaming.common import run_available


def test_tables_as_streams(spark, dataset):
    folder, con = dataset
    assert_same(Q.quality_metrics(spark, folder), con, DAILY_FAILURES_SQL)


def test_parts_repeats_and_restart(spark, dataset):
    folder, con = dataset
    t, base = Tables(spark, folder), work_dir(spark, "quality_restart")
    feed, rows = t.exercise_feed, t.member_rows

    def land(part, mode="append"):
        feed.where(f"pos % 3 = {part}").coalesce(2).write.mode(mode).parquet(f"{base}/feed")
        rows.where(f"line_no % 3 = {2 - part}").coalesce(2).write.mode(mode).parquet(f"{base}/rows")

    def run():
        run_available(Q.quality_stream(spark, f"{base}/feed", feed.schema, f"{base}/rows", rows.schema, t.landed_files, f"{base}/metrics", f"{base}/checkpoint", 1))

    land(2)
    run()
    run()  # nothing new
    land(0)
    land(2)  # delivered again
    run()
    land(1)
    run()
    assert_same(Q.current_metrics(spark, f"{base}/metrics"), con, DAILY_FAILURES_SQL)
