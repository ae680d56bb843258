"""Delivery-feed queries (streamed and batch) against DuckDB restatements."""

import pytest

from compare import assert_same
from tillroll import jobs
from tillroll.streaming import feed_sql as S

CASES = [
    (jobs.stream_fact_upsert, S.CURRENT_FEED_LINES_SQL),
    (jobs.stream_monthly_revenue, S.FEED_MONTHLY_REVENUE_SQL),
    (jobs.stream_active_customers, S.FEED_MONTHLY_ACTIVE_SQL),
    (jobs.stream_daily_revenue_late_cut, S.FEED_DAILY_REVENUE_LATE_CUT_SQL),
    (jobs.merge_arrivals_into_fact, S.MERGED_FACT_AS_OF_CUTOFF_SQL),
    (jobs.monthly_revenue_as_of_close, S.MONTHLY_REVENUE_AS_OF_CLOSE_SQL),
    (jobs.feed_quality_daily, S.FEED_QUALITY_DAILY_SQL),
    (jobs.combined_fact_table, S.COMBINED_FACT_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql)
