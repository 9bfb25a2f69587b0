"""Sales KPI jobs against their reference SQL, on the small and the odd tables."""

import pytest

from tillroll.plans import sales
from sqlcheck import assert_matches_sql

CASES = [
    (sales.kpi_summary, sales.KPI_SUMMARY_SQL),
    (sales.order_totals, sales.ORDER_TOTALS_SQL),
    (sales.anonymous_vs_known, sales.ANONYMOUS_VS_KNOWN_SQL),
    (sales.revenue_concentration, sales.REVENUE_CONCENTRATION_SQL),
    (sales.monthly_trend, sales.MONTHLY_TREND_SQL),
    (sales.top_products, sales.TOP_PRODUCTS_SQL),
    (sales.top_products_by_country, sales.TOP_PRODUCTS_BY_COUNTRY_SQL),
    (sales.top_customers, sales.TOP_CUSTOMERS_SQL),
    (sales.country_share, sales.COUNTRY_SHARE_SQL),
    (sales.order_timing, sales.ORDER_TIMING_SQL),
    (sales.return_rates, sales.RETURN_RATES_SQL),
    (sales.dashboard_cube, sales.DASHBOARD_CUBE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(job(spark, root), sql, root)
