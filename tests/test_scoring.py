"""Next-month buyer scores: coverage, range, no look-ahead, and held-out ranking quality."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.operators.cleaning import clean_transactions
from tillroll.operators.scoring import next_month_buyer_scores


def auc(pairs):
    """Area under the ROC curve of (score, outcome) pairs, ties counted half."""
    pos = [s for s, y in pairs if y]
    neg = [s for s, y in pairs if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.fixture(scope="module")
def fct(spark, sf_dir):
    return clean_transactions(spark.read.parquet(f"{sf_dir}/retail_lines.parquet")).cache()


def test_scores_cover_history_customers_and_rank_june_buyers(spark, sf_dir, fct):
    scores = {r.customer_id: r.score for r in jobs.next_month_buyer_scores(spark, sf_dir).collect()}
    known = {r[0] for r in fct.filter(F.col("invoice_month") <= dt.date(2023, 5, 31))
             .select("customer_id").distinct().collect()}
    assert set(scores) == known
    assert all(0.0 <= s <= 1.0 for s in scores.values())
    june = {r[0] for r in fct.filter(F.col("invoice_month") == dt.date(2023, 6, 30))
            .select("customer_id").distinct().collect()}
    assert auc([(s, c in june) for c, s in scores.items()]) >= 0.65


def test_later_lines_do_not_change_scores(fct):
    cutoff = dt.date(2023, 5, 31)
    full = {r.customer_id: r.score for r in next_month_buyer_scores(fct, cutoff).collect()}
    history = fct.filter(F.col("invoice_month") <= cutoff)
    only_history = {r.customer_id: r.score for r in next_month_buyer_scores(history, cutoff).collect()}
    assert full.keys() == only_history.keys()
    assert all(full[c] == pytest.approx(only_history[c], abs=1e-12) for c in full)
