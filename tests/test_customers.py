"""Customer jobs (RFM, cohorts, retention, repeat, gaps) against their reference SQL."""

import pytest

from tillroll.plans import customers
from sqlcheck import assert_matches_sql

CASES = [
    (customers.rfm_segment_summary, customers.RFM_SEGMENT_SUMMARY_SQL),
    (customers.segment_migration, customers.SEGMENT_MIGRATION_SQL),
    (customers.customer_cohorts, customers.CUSTOMER_COHORTS_SQL),
    (customers.cohort_retention, customers.COHORT_RETENTION_SQL),
    (customers.retention_curve, customers.RETENTION_CURVE_SQL),
    (customers.repeat_rate, customers.REPEAT_RATE_SQL),
    (customers.lifecycle_funnel, customers.LIFECYCLE_FUNNEL_SQL),
    (customers.repurchase_gaps, customers.REPURCHASE_GAPS_SQL),
    (customers.customer_overview, customers.CUSTOMER_OVERVIEW_SQL),
    (customers.cohort_revenue, customers.COHORT_REVENUE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(job(spark, root), sql, root)


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_rfm_segmentation_written_table(spark, request, which, tmp_path):
    root = request.getfixturevalue(which)
    out = customers.rfm_segmentation(spark, root, out=str(tmp_path / "segments"))
    assert_matches_sql(out, customers.RFM_SEGMENTATION_SQL, root)


def test_approx_gaps_within_rank_error(spark, small_root):
    from sqlcheck import duckdb_result
    approx = customers.repurchase_gaps_approx(spark, small_root).collect()[0]
    _, rows = duckdb_result(customers.REPURCHASE_GAPS_SQL, small_root)
    exact = rows[0]
    assert approx["gaps"] == exact[0] and approx["customers"] == exact[1]
    _, gaps = duckdb_result(customers.REPURCHASE_GAPS_SQL.replace(
        "SELECT count(gap)::BIGINT AS gaps", "SELECT list(gap ORDER BY gap) AS g, count(gap)::BIGINT AS gaps"), small_root)
    ordered = [g for g in gaps[0][0] if g is not None]
    n = len(ordered)
    for p, v in zip([0.25, 0.5, 0.75, 0.9], [approx["p25"], approx["p50"], approx["p75"], approx["p90"]]):
        positions = [i for i, g in enumerate(ordered) if abs(g - v) < 1e-9]
        assert positions, f"{v} is not a gap value"
        assert min(abs(i - p * (n - 1)) for i in positions) <= 0.01 * n
