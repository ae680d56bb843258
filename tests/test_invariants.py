"""Laws that hold on any input: partition-independent results, agreeing totals, retention bounds."""

import pytest

from tillroll.operators import cleaning, customers, products, quality, retention, revenue


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def raw(spark, sf_dir):
    return spark.read.parquet(f"{sf_dir}/retail_lines.parquet")


@pytest.mark.parametrize("metric", [
    revenue.mrr_monthly, revenue.revenue_by_country_monthly, customers.customer_lifetime_value,
    products.top_products_by_revenue, retention.customer_retention_monthly, customers.cohort_retention,
], ids=lambda f: f.__name__)
def test_results_do_not_depend_on_partitioning(raw, metric):
    one = metric(cleaning.clean_transactions(raw.coalesce(1)))
    many = metric(cleaning.clean_transactions(raw.repartition(7)))
    assert rows(one) == rows(many)


def test_revenue_totals_agree_across_views(raw):
    row = quality.revenue_reconciliation(cleaning.clean_transactions(raw)).first()
    assert row.agree
    assert row.fact_total == row.order_total == row.mrr_total == row.clv_total == row.country_total == row.product_total


def test_retention_bounds_and_subset(raw):
    fct = cleaning.clean_transactions(raw)
    calendar = {r.invoice_month: r for r in retention.customer_retention_monthly(fct).collect()}
    written = {r.invoice_month: r for r in retention.customer_retention_as_written(fct).collect()}
    assert all(0.0 <= r.retention_rate <= 1.0 for r in calendar.values())
    assert set(written) <= set(calendar)
    assert all(written[m].retention_rate == calendar[m].retention_rate for m in written)
    assert all(m.day == 31 for m in written)


def test_clean_and_rejected_partition_the_raw_lines(raw):
    counts = cleaning.row_counts(raw).first()
    assert counts.raw_rows == counts.clean_rows + cleaning.rejected_lines(raw).count()
