"""What customers buy together, and what they send back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.cleaning import PARSED_RETAIL_LINES_SQL, parse_lines
from tillroll.operators.sqlparts import WITH_FACT


def products_bought_together(fct: DataFrame, min_percent: int = 1) -> DataFrame:
    """Pairs of stock codes found together on at least `min_percent` % of invoices, with their lift.

    A pair is never more frequent than its rarer product, so products below the
    limit are left out first. What remains of an invoice is short, whatever its
    length: few products can reach the limit.
    """
    items = fct.select("invoice_no", "stock_code").distinct()
    baskets = fct.agg(F.count_distinct("invoice_no").alias("n"))
    frequent = (
        items.groupBy("stock_code").agg(F.count(F.lit(1)).alias("holding"))
        .join(F.broadcast(baskets), F.col("holding") * 100 >= F.col("n") * min_percent)
    )
    codes = (items.join(frequent, "stock_code").groupBy("invoice_no")
             .agg(F.array_sort(F.collect_list("stock_code")).alias("codes")))
    pairs = (
        codes.select("codes", F.posexplode("codes").alias("place", "stock_code_a"))
        .select("stock_code_a", F.explode(F.expr("slice(codes, place + 2, size(codes))")).alias("stock_code_b"))
        .groupBy("stock_code_a", "stock_code_b").agg(F.count(F.lit(1)).alias("invoices"))
    )
    a = frequent.select(F.col("stock_code").alias("stock_code_a"), F.col("holding").alias("holding_a"), "n")
    b = frequent.select(F.col("stock_code").alias("stock_code_b"), F.col("holding").alias("holding_b"))
    confidence = F.col("invoices") / F.col("holding_a")
    return (
        pairs.join(a, "stock_code_a").join(b, "stock_code_b")
        .filter(F.col("invoices") * 100 >= F.col("n") * min_percent)
        .select(
            "stock_code_a", "stock_code_b", "invoices",
            (F.col("invoices") / F.col("n")).alias("support"),
            confidence.alias("confidence_ab"),
            (F.col("invoices") / F.col("holding_b")).alias("confidence_ba"),
            (confidence / (F.col("holding_b") / F.col("n"))).alias("lift"),
        )
    )


def cancelled_purchases(raw: DataFrame) -> DataFrame:
    """Each cancellation line with the customer's latest purchase of the product up to then.

    Purchase and cancellation times of a customer and product are read in order,
    so no purchase is paired with every cancellation. One purchase may serve
    several cancellations; a cancellation without a purchase has null there.
    """
    lines = parse_lines(raw).select(
        F.col("_invoice_no").alias("invoice_no"), F.col("_stock_code").alias("stock_code"),
        F.col("_customer_id").cast("int").alias("customer_id"), F.col("_quantity").alias("quantity"),
        F.col("_invoice_timestamp").alias("at"), "_reason",
    )
    cancelled = lines.filter("_reason = 'cancellation'").drop("_reason")
    bought = (lines.filter("_reason IS NULL").select("stock_code", "customer_id", "at").distinct()
              .withColumn("purchased_at", F.col("at")))
    # The default frame includes rows of the same time, so a purchase at the time of its cancellation counts.
    so_far = Window.partitionBy("customer_id", "stock_code").orderBy("at")
    return (
        cancelled.withColumn("is_cancelled", F.lit(True)).unionByName(bought, allowMissingColumns=True)
        .withColumn("purchased_at", F.max("purchased_at").over(so_far))
        .filter("is_cancelled")
        .select("invoice_no", "stock_code", "customer_id", "quantity", F.col("at").alias("cancelled_at"),
                "purchased_at", F.date_diff("at", "purchased_at").alias("days_between"))
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""{WITH_FACT},
     items AS (SELECT DISTINCT invoice_no, stock_code FROM fct),
     held AS (SELECT stock_code, count(*) AS holding FROM items GROUP BY 1),
     total AS (SELECT count(DISTINCT invoice_no) AS n FROM fct)
SELECT a.stock_code AS stock_code_a, b.stock_code AS stock_code_b, count(*) AS invoices,
       count(*) / any_value(n) AS support, count(*) / any_value(ha.holding) AS confidence_ab,
       count(*) / any_value(hb.holding) AS confidence_ba,
       count(*) * any_value(n) / (any_value(ha.holding) * any_value(hb.holding)) AS lift
FROM items a JOIN items b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
JOIN held ha ON ha.stock_code = a.stock_code JOIN held hb ON hb.stock_code = b.stock_code CROSS JOIN total
GROUP BY 1, 2 HAVING 100 * count(*) >= any_value(n)
"""

CANCELLED_PURCHASES_SQL = f"""{WITH_FACT}, parsed AS ({PARSED_RETAIL_LINES_SQL})
SELECT c._invoice_no AS invoice_no, c._stock_code AS stock_code, CAST(trunc(c._customer_id) AS INTEGER) AS customer_id,
       c._quantity AS quantity, c._invoice_timestamp AS cancelled_at, p.at AS purchased_at,
       CAST(date_diff('day', CAST(p.at AS DATE), CAST(c._invoice_timestamp AS DATE)) AS INTEGER) AS days_between
FROM (SELECT * FROM parsed WHERE _reason = 'cancellation') c
LEFT JOIN LATERAL (
    SELECT max(invoice_timestamp) AS at FROM fct
    WHERE fct.customer_id = CAST(trunc(c._customer_id) AS INTEGER) AND fct.stock_code = c._stock_code
      AND fct.invoice_timestamp <= c._invoice_timestamp) p ON true
"""
