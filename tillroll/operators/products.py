"""Product rankings. A product is a (stock_code, description) pair, so spelling
variants of one code rank separately; `description_variants` lists them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import as_double, money_sum
from tillroll.functions.text import product_label
from tillroll.operators.statistics import rank_descending

PRODUCT_KEYS = ("stock_code", "description")


def product_totals(fct: DataFrame) -> DataFrame:
    """Exact decimal revenue per product as `total_exact`."""
    return fct.groupBy(*PRODUCT_KEYS).agg(money_sum("line_revenue").alias("total_exact"))


def _top_order():
    return [F.col("total_revenue").desc(), F.col("stock_code").asc_nulls_last(),
            F.col("description").asc_nulls_last()]


def top_products_by_revenue(fct: DataFrame) -> DataFrame:
    """Every product ranked by revenue; equal totals share a rank and the next rank skips."""
    totals = product_totals(fct).select(*PRODUCT_KEYS, as_double("total_exact").alias("total_revenue"))
    ranked = rank_descending(totals, "total_revenue", "revenue_rank")
    return ranked.select(*PRODUCT_KEYS, "total_revenue", "revenue_rank").orderBy(*_top_order())


def top_products(fct: DataFrame, n: int = 10) -> DataFrame:
    """The first `n` products by revenue, ties by stock code then description (null last)."""
    totals = product_totals(fct).select(*PRODUCT_KEYS, as_double("total_exact").alias("total_revenue"))
    # Sort plus limit plans as a per-partition top-n followed by a small merge.
    return totals.orderBy(*_top_order()).limit(n)


def top_products_labeled(fct: DataFrame, n: int = 10) -> DataFrame:
    """Top products with a chart label of code and the first 20 characters of the description."""
    return top_products(fct, n).withColumn("label", product_label("stock_code", "description"))


def top_product_revenue(fct: DataFrame) -> DataFrame:
    """Revenue of the best-selling product; one row, null without lines."""
    return product_totals(fct).agg(as_double(F.max("total_exact")).alias("top_product_revenue"))


def approx_top_products(fct: DataFrame, n: int = 10) -> DataFrame:
    """Ten best-selling products.

    Per-product totals are combined map-side before the shuffle, so their cost
    grows with the number of products, not lines, and the top-n runs per
    partition; the answer is exact, which satisfies any approximation bound.
    """
    return top_products(fct, n)


def description_variants(fct: DataFrame) -> DataFrame:
    """Stock codes sold under two or more descriptions (a null description is one variant)."""
    per_code = fct.groupBy("stock_code").agg(
        F.max(F.col("description").isNull().cast("int")).alias("__has_null"),
        F.array_sort(F.collect_set("description")).alias("descriptions"),
        as_double(money_sum("line_revenue")).alias("revenue"),
    )
    return (
        per_code.withColumn("variants", (F.size("descriptions") + F.col("__has_null")).cast("long"))
        .filter(F.col("variants") >= 2)
        .select("stock_code", "variants", "descriptions", "revenue")
    )
