"""Buyers of month ranges on a few purchases worked out by hand."""

import datetime as dt

from tillroll.operators.month_ranges import buyers_by_month_range

JAN, FEB, MAY = dt.date(2023, 1, 31), dt.date(2023, 2, 28), dt.date(2023, 5, 31)
SCHEMA = "customer_id int, invoice_month date, line_revenue double"


def test_buyers_of_several_months_count_once(spark):
    # Nobody bought in March and April, and everyone of May had bought before.
    lines = [(1, JAN, 10.0), (1, JAN, 10.0), (2, JAN, 4.0), (3, FEB, 6.0), (1, FEB, 1.0), (1, MAY, 5.0), (2, MAY, 9.0)]
    found = {tuple(row) for row in buyers_by_month_range(spark.createDataFrame(lines, SCHEMA)).collect()}
    assert found == {(JAN, JAN, 2, 12.0), (JAN, FEB, 3, 31 / 3), (JAN, MAY, 3, 15.0),
                     (FEB, FEB, 2, 3.5), (FEB, MAY, 3, 7.0), (MAY, MAY, 2, 7.0)}


def test_without_lines_there_are_no_ranges(spark):
    assert buyers_by_month_range(spark.createDataFrame([], SCHEMA)).isEmpty()
