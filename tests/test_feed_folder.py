"""The feed jobs on a delivery table that is a folder of files, as Spark writes it."""

import pytest
from compare import assert_same, duck_for

from tillroll import jobs
from tillroll.streaming import feed_sql as S


@pytest.fixture(scope="module")
def feed_folder(spark, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    arrivals = spark.read.parquet(f"{data_root}/sf0.001/line_arrivals.parquet")
    arrivals.repartition(3).write.parquet(f"{folder}/line_arrivals.parquet")
    return folder


@pytest.mark.parametrize("job,sql", [
    (jobs.stream_active_customers, S.FEED_MONTHLY_ACTIVE_SQL),
    (jobs.stream_daily_revenue_late_cut, S.FEED_DAILY_REVENUE_LATE_CUT_SQL),
    (jobs.stream_fact_upsert, S.CURRENT_FEED_LINES_SQL),
    (jobs.stream_monthly_revenue, S.FEED_MONTHLY_REVENUE_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_reads_every_file(spark, data_root, feed_folder, job, sql):
    assert_same(job(spark, feed_folder), duck_for(f"{data_root}/sf0.001"), sql)
