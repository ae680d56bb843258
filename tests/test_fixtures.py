"""Small hand-built inputs whose every expected value is worked out by hand."""

import datetime as dt

import pytest

from tillroll.operators import cleaning, customers, filters, orders, products, retention, revenue
from tillroll.operators.filters import ReportFilter
from tillroll.plans import report
from tillroll.sources.columns import MissingColumnsError, check_required_columns

RAW_COLUMNS = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]
BASE = dict(InvoiceNo="1001", StockCode="A1", Description="Red mug", Quantity="2",
            InvoiceDate="2011-01-05 10:00:00", UnitPrice="2.50", CustomerID="7", Country="France")
CHANGES = [
    {}, {}, {"Description": "\t Red mug \n"}, {"InvoiceNo": "C1001"}, {"InvoiceNo": " c1001"},
    {"InvoiceNo": "A1001"}, {"Quantity": "0"}, {"Quantity": "-1"}, {"Quantity": "abc"}, {"Quantity": "2.6"},
    {"UnitPrice": "0"}, {"UnitPrice": "NaN"}, {"InvoiceDate": "not a date"},
    {"InvoiceDate": "2012-02-29 23:59:59"}, {"CustomerID": None}, {"CustomerID": "7.0"},
    {"Description": None}, {"InvoiceNo": None}, {"StockCode": None},
]


def raw_frame(spark, rows, columns=RAW_COLUMNS):
    return spark.createDataFrame([tuple(r[c] for c in columns) for r in rows],
                                 ", ".join(f"`{c}` string" for c in columns))


@pytest.fixture(scope="module")
def dirty(spark):
    return raw_frame(spark, [{**BASE, **change} for change in CHANGES])


def test_cleaning_keeps_the_valid_rows(dirty):
    rows = cleaning.clean_transactions(dirty).collect()
    assert len(rows) == 8
    assert sum(r.line_revenue for r in rows) == pytest.approx(41.5)
    assert {r.description for r in rows} == {"Red mug", None}
    assert {r.invoice_no for r in rows} == {"1001", "A1001"}
    frac = [r for r in rows if r.line_revenue == pytest.approx(6.5)]
    assert len(frac) == 1 and frac[0].quantity == 3
    assert {r.invoice_month for r in rows} == {dt.date(2011, 1, 31), dt.date(2012, 2, 29)}
    assert {r.customer_id for r in rows} == {7}


def test_missing_text_as_nan_keeps_null_invoice_and_stock_code(dirty):
    rows = cleaning.clean_transactions(dirty, missing_text="nan").collect()
    assert len(rows) == 10
    assert sum(r.line_revenue for r in rows) == pytest.approx(51.5)


def test_rejected_lines_name_the_first_broken_rule(dirty):
    reasons = sorted(r.reason for r in cleaning.rejected_lines(dirty).collect())
    assert reasons == sorted(["cancellation", "cancellation", "non_positive_quantity", "non_positive_quantity",
                              "bad_quantity", "non_positive_price", "bad_price", "bad_date", "missing_customer",
                              "missing_invoice", "missing_stock_code"])
    counts = cleaning.row_counts(dirty).first()
    assert (counts.raw_rows, counts.clean_rows) == (19, 8)


def test_parsers_accept_documented_formats_only(spark):
    # Made-up values covering each accepted and rejected text form.
    cases = [
        ("2023-03-01 09:05:00", " 17850.0 ", dt.datetime(2023, 3, 1, 9, 5), 17850),
        ("2023-03-01T09:05:00", "\t17850\n", dt.datetime(2023, 3, 1, 9, 5), 17850),
        ("3/1/2023 9:05", "1.7850e4", dt.datetime(2023, 3, 1, 9, 5), 17850),
        ("12/31/2023 23:59", "+17850", dt.datetime(2023, 12, 31, 23, 59), 17850),
        ("2/30/2023 1:00", "17850", None, 17850),
        ("2023-03-01 24:00:00", "17850", None, 17850),
        ("2023-03-01", "17850", None, 17850),
        ("2023-03-01 09:05:00\n", "17850", None, 17850),
        ("2023-03-01 09:05:00", "Infinity", dt.datetime(2023, 3, 1, 9, 5), None),
        ("2023-03-01 09:05:00", "1e999", dt.datetime(2023, 3, 1, 9, 5), None),
        ("2023-03-01 09:05:00", "0x10", dt.datetime(2023, 3, 1, 9, 5), None),
        ("2023-03-01 09:05:00", "12d", dt.datetime(2023, 3, 1, 9, 5), None),
        ("2023-03-01 09:05:00", "", dt.datetime(2023, 3, 1, 9, 5), None),
    ]
    rows = [{**BASE, "InvoiceDate": d, "CustomerID": c} for d, c, _, _ in cases]
    parsed = cleaning.parse_lines(raw_frame(spark, rows)).orderBy("InvoiceDate").collect()
    got = {(r.InvoiceDate, r.CustomerID): (r._invoice_timestamp, r._customer_id) for r in parsed}
    for d, c, ts, cust in cases:
        assert got[(d, c)] == (ts, cust), (d, c)


def test_headers_are_trimmed_and_missing_columns_named(spark):
    padded = raw_frame(spark, [BASE]).withColumnRenamed("Country", " Country\t")
    assert cleaning.clean_transactions(padded).count() == 1
    extra = raw_frame(spark, [{**BASE, "Note": "x"}], RAW_COLUMNS + ["Note"])
    assert cleaning.clean_transactions(extra).columns[-1] == "country"
    missing = raw_frame(spark, [BASE], RAW_COLUMNS[:3])
    with pytest.raises(MissingColumnsError) as err:
        cleaning.clean_transactions(missing)
    assert err.value.missing == RAW_COLUMNS[3:]
    report_rows = {r.column_name: r.present for r in check_required_columns(spark, missing).collect()}
    assert [c for c, ok in report_rows.items() if not ok] == RAW_COLUMNS[3:]


METRIC_LINES = """\
1,A,Red mug,2,2011-01-05 09:00:00,5.00,1,UK
1,B,Extra large hanging lantern,1,2011-01-05 09:00:00,20.00,1,UK
2,A,Red mug,4,2011-01-20 12:00:00,5.00,2,France
3,C,Tea towel,10,2011-02-03 10:00:00,4.00,1,UK
4,A,Red mug,2,2011-02-28 23:59:00,5.00,3,UK
4,B,Extra large hanging lantern,1,2011-03-01 00:01:00,20.00,3,UK
5,A,RED MUG,1,2011-03-15 14:00:00,5.00,2,France
6,D,Candle,5,2011-04-10 11:00:00,3.00,3,UK
7,D,Candle,2,2011-05-02 16:00:00,3.00,4,Germany
8,D,Candle,1,2011-07-09 08:00:00,3.00,4,Germany"""


@pytest.fixture(scope="module")
def fct(spark):
    rows = [dict(zip(RAW_COLUMNS, line.split(","))) for line in METRIC_LINES.splitlines()]
    return cleaning.clean_transactions(raw_frame(spark, rows)).cache()


def d(y, m, day):
    return dt.date(y, m, day)


def test_monthly_metrics(fct):
    assert [(r.invoice_month, r.mrr) for r in revenue.mrr_monthly(fct).collect()] == [
        (d(2011, 1, 31), 50.0), (d(2011, 2, 28), 50.0), (d(2011, 3, 31), 25.0),
        (d(2011, 4, 30), 15.0), (d(2011, 5, 31), 6.0), (d(2011, 7, 31), 3.0)]
    active = {r.invoice_month: r.active_customers for r in customers.customer_monthly_active(fct).collect()}
    assert active == {d(2011, 1, 31): 2, d(2011, 2, 28): 2, d(2011, 3, 31): 2, d(2011, 4, 30): 1,
                      d(2011, 5, 31): 1, d(2011, 7, 31): 1}
    assert [r.aov for r in orders.aov_monthly(fct).collect()] == [25.0, 25.0, 12.5, 15.0, 6.0, 3.0]
    assert orders.aov_overall(fct).first().aov == pytest.approx(149 / 9)
    assert orders.aov_by_invoice(fct).first().aov == 18.625


def test_retention_readings(fct):
    cal = [(r.invoice_month, r.customers_previous, r.customers_retained, r.retention_rate)
           for r in retention.customer_retention_monthly(fct).collect()]
    assert cal == [(d(2011, 2, 28), 2, 1, 0.5), (d(2011, 3, 31), 2, 1, 0.5),
                   (d(2011, 4, 30), 2, 1, 0.5), (d(2011, 5, 31), 1, 0, 0.0)]
    written = [(r.invoice_month, r.retention_rate) for r in retention.customer_retention_as_written(fct).collect()]
    assert written == [(d(2011, 3, 31), 0.5)]
    assert retention.latest_retention(fct, "calendar").first()[0] == 0.0
    assert retention.latest_retention(fct, "as_written").first()[0] == 0.5
    pairs = {r.month: r.prev_month for r in retention.month_pairs(fct).collect()}
    assert pairs[d(2011, 3, 31)] == d(2011, 2, 28) and pairs[d(2011, 4, 30)] == d(2011, 3, 30)


def test_lifetime_value(fct):
    clv = {r.customer_id: (r.first_order_month, r.last_order_month, r.order_count, r.total_revenue, r.avg_order_value)
           for r in customers.customer_lifetime_value(fct).collect()}
    assert clv == {
        1: (d(2011, 1, 31), d(2011, 2, 28), 2, 70.0, 35.0),
        2: (d(2011, 1, 31), d(2011, 3, 31), 2, 25.0, 12.5),
        3: (d(2011, 2, 28), d(2011, 4, 30), 2, 45.0, 15.0),
        4: (d(2011, 5, 31), d(2011, 7, 31), 2, 9.0, 4.5),
    }
    assert customers.clv_median(fct).first()[0] == 35.0


def test_products_and_countries(fct):
    ranks = {(r.stock_code, r.description): (r.total_revenue, r.revenue_rank)
             for r in products.top_products_by_revenue(fct).collect()}
    assert ranks == {("A", "Red mug"): (40.0, 1), ("B", "Extra large hanging lantern"): (40.0, 1),
                     ("C", "Tea towel"): (40.0, 1), ("D", "Candle"): (24.0, 4), ("A", "RED MUG"): (5.0, 5)}
    top2 = products.top_products_labeled(fct, 2).collect()
    assert [(r.stock_code, r.description) for r in top2] == [("A", "Red mug"), ("B", "Extra large hanging lantern")]
    assert top2[1].label == "B - Extra large hanging "
    assert [(r.country, r.revenue) for r in revenue.revenue_by_country(fct).collect()] == [
        ("UK", 115.0), ("France", 25.0), ("Germany", 9.0)]
    assert revenue.revenue_by_country_monthly(fct).count() == 8
    variants = products.description_variants(fct).collect()
    assert [(r.stock_code, r.variants, r.descriptions) for r in variants] == [("A", 2, ["RED MUG", "Red mug"])]


@pytest.mark.parametrize("flt,expected", [
    (ReportFilter(), (3.0, 0.0, 18.625, 35.0, 40.0)),
    (ReportFilter(d(2011, 2, 15), d(2011, 3, 1), ("UK",)), (20.0, 0.0, 35.0, 35.0, 40.0)),
    (ReportFilter(countries=("Spain",)), (None, 0.0, None, None, None)),
    (ReportFilter(d(2011, 5, 1), d(2011, 2, 1)), (None, 0.0, None, None, None)),
])
def test_kpi_snapshot(fct, flt, expected):
    row = report.kpi_snapshot(fct, flt, "calendar").collect()
    assert len(row) == 1 and tuple(row[0]) == expected
    assert report.kpi_snapshot(fct, flt, "as_written").first().latest_retention == 0.5


def test_kpi_display_rounds_ties_to_even(fct):
    text = report.kpi_display(report.kpi_snapshot(fct, ReportFilter())).first()
    assert tuple(text) == ("£3", "0.0%", "£18.62", "£35", "£40")
    empty = report.kpi_display(report.kpi_snapshot(fct, ReportFilter(countries=("Spain",)))).first()
    assert tuple(empty) == ("N/A", "0.0%", "N/A", "N/A", "N/A")


def test_empty_input_gives_one_null_row_or_no_rows(fct):
    empty = fct.limit(0)
    assert tuple(orders.aov_overall(empty).collect()[0]) == (None,)
    assert tuple(filters.month_bounds(empty).collect()[0]) == (None, None)
    assert tuple(orders.aov_by_invoice(empty).collect()[0]) == (None,)
    assert tuple(report.kpi_snapshot(empty, ReportFilter()).collect()[0]) == (None,) * 5
    assert revenue.mrr_monthly(empty).count() == 0
    assert customers.clv_median(empty).collect()[0][0] is None


def test_full_range_filter_changes_nothing(fct):
    bounds = filters.default_filter_range(fct).first()
    flt = ReportFilter(bounds.start_date, bounds.end_date)
    assert filters.filtered_lines(fct, flt).count() == fct.count()
    assert filters.filtered_lines(fct, ReportFilter(countries=("UK", "UK"))).count() == 6
