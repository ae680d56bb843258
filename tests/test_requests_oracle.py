"""The per-request batch against a brute-force DuckDB restatement."""

import pytest

from compare import assert_same
from tillroll import jobs
from tillroll.plans import requests_sql as S

CASES = [
    (jobs.mrr_per_request, S.MRR_PER_REQUEST_SQL),
    (jobs.revenue_by_country_per_request, S.REVENUE_BY_COUNTRY_PER_REQUEST_SQL),
    (jobs.top_products_per_request, S.TOP_PRODUCTS_PER_REQUEST_SQL),
    (jobs.kpi_snapshot_per_request, S.KPI_SNAPSHOT_PER_REQUEST_SQL),
    (jobs.report_tables_per_request, S.REPORT_TABLES_PER_REQUEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql)
