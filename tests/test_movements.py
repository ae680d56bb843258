import datetime as dt

import pytest

from tillroll import jobs
from tillroll.operators.movements import MOVEMENTS, mrr_movements


def end(month):
    return (dt.date(2023 + month // 12, month % 12 + 1, 1)) - dt.timedelta(days=1)


def test_hand_worked_months(spark):
    lines = [(1, 1, 10.0), (1, 2, 15.0), (1, 5, 4.0), (2, 1, 7.0), (2, 2, 3.0), (2, 2, 2.0), (3, 2, 1.0)]
    fct = spark.createDataFrame([(c, end(m), r) for c, m, r in lines], "customer_id int, invoice_month date, line_revenue double")
    assert [tuple(r)[1:] for r in mrr_movements(fct).collect()] == [
        (0, 17, 0, 0, 0, 0, 17), (17, 1, 0, 5, -2, 0, 21), (21, 0, 0, 0, 0, -21, 0), (0, 0, 0, 0, 0, 0, 0), (0, 0, 4, 0, 0, 0, 4),
    ]
    assert mrr_movements(fct.limit(0)).count() == 0


def test_movements_explain_the_change(spark, sf_dir):
    closing = {r["invoice_month"]: r["mrr"] for r in jobs.mrr_monthly(spark, sf_dir).collect()}
    rows = jobs.mrr_movements(spark, sf_dir).collect()
    for r in rows:
        assert r["opening_mrr"] + sum(r[m] for m in MOVEMENTS) == pytest.approx(r["closing_mrr"], abs=0.01)
        assert r["closing_mrr"] == pytest.approx(closing.pop(r["invoice_month"], 0.0))
    assert not closing
