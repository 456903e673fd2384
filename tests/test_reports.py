"""Catalog, member, landing and engagement reports against reference SQL."""

from __future__ import annotations

import pytest
from compare import assert_same, duck_rows
from fitforge.plans import catalog_reports as CR
from fitforge.plans import catalog_reports_sql as CRQ
from fitforge.plans import member_reports as MR
from fitforge.plans import member_reports_sql as MRQ
from fitforge.plans import member_profiles_sql as MPQ


def test_snapshot_metadata(spark, dataset):
    folder, con = dataset
    df = CR.exercise_snapshot_build(spark, folder)
    assert_same(df, con, CRQ.SNAPSHOT_METADATA_SQL, drop=("scraped_at",))
    assert len(df.first()["scraped_at"]) == 19


def test_quantiles_within_rank_error(spark, dataset):
    folder, con = dataset
    got = MR.member_measure_quantiles(spark, folder).collect()
    values = {}
    for wt, m, v in duck_rows(con, f"SELECT workout_type, m, v FROM ({MPQ.PROFILES_SQL}) p, "
                              "LATERAL (VALUES ('bmi', bmi), ('fitness_score', fitness_score), "
                              "('calorie_burn_rate', calorie_burn_rate)) t(m, v)"):
        values.setdefault((wt, m), []).append(v)
    assert len(got) == len(values)
    for r in got:
        vals = sorted(x for x in values[(r["workout_type"], r["measure"])] if x is not None)
        n = len(vals)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")):
            v = r[col]
            if n == 0:
                assert v is None
                continue
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1, (r, col)


def test_distinct_estimate_within_five_percent(spark, dataset):
    folder, con = dataset
    exact = dict(duck_rows(con, f"SELECT workout_type, count(*) FROM (SELECT DISTINCT workout_type, age, gender, "
                           f"weight_kg, height_m FROM ({MPQ.RECODED_MEMBERS_SQL}) r) x GROUP BY workout_type"))
    got = {r["workout_type"]: r["persons"] for r in MR.distinct_member_estimate(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v + 1e-9, (k, got[k], v)


@pytest.mark.parametrize("fn,sql", [(MR.member_intensity_bands, MRQ.INTENSITY_BANDS_SQL),
                                    (CR.exercise_catalog_domains_drift, CRQ.DOMAINS_DRIFT_SQL)])
def test_added_reports(spark, dataset, fn, sql):
    folder, con = dataset
    assert_same(fn(spark, folder), con, sql)
