"""DuckDB SQL restating the data-quality reports over `retail_lines`."""

from __future__ import annotations

from tillroll.operators.cleaning import FACT_PROJECTION_SQL
from tillroll.operators.sqlparts import WITH_FACT, WITH_PARSED, money, money_total

DUPLICATE_LINES_SQL = f"""{WITH_FACT}
SELECT *, count(*) AS copies FROM fct GROUP BY ALL HAVING count(*) >= 2"""

INVOICES_SPANNING_GROUPS_SQL = f"""{WITH_FACT}
SELECT invoice_no, count(DISTINCT invoice_month) AS months, count(DISTINCT customer_id) AS customers,
       {money_total('line_revenue')} AS revenue
FROM fct GROUP BY invoice_no HAVING months >= 2 OR customers >= 2"""

LATE_LINES_SQL = f"""{WITH_PARSED},
c AS (SELECT {FACT_PROJECTION_SQL}, source_file FROM p WHERE _reason IS NULL),
f AS (SELECT *, last_day(make_date(
          TRY_CAST(regexp_extract(source_file, '_(\\d{{4}})_(\\d{{2}})\\.xlsx$', 1) AS INTEGER),
          TRY_CAST(regexp_extract(source_file, '_(\\d{{4}})_(\\d{{2}})\\.xlsx$', 2) AS INTEGER), 1)) AS file_month
      FROM c WHERE regexp_matches(source_file, '_(\\d{{4}})_(\\d{{2}})\\.xlsx$'))
SELECT source_file, invoice_month, count(*) AS late_lines, {money_total('line_revenue')} AS late_revenue
FROM f WHERE invoice_month < file_month GROUP BY 1, 2"""

ANONYMOUS_REVENUE_SQL = f"""{WITH_PARSED},
x AS (SELECT CAST(last_day(_invoice_timestamp) AS DATE) AS invoice_month, _reason IS NULL AS ident,
             _quantity * _unit_price AS rev
      FROM p WHERE _reason IS NULL
         OR (_reason = 'missing_customer' AND left(_invoice_no, 1) NOT IN ('C', 'c')
             AND _quantity > 0 AND _unit_price > 0)),
m AS (SELECT invoice_month,
             coalesce(sum(CASE WHEN ident THEN {money('rev')} END), 0) AS i,
             coalesce(sum(CASE WHEN NOT ident THEN {money('rev')} END), 0) AS a
      FROM x GROUP BY 1)
SELECT invoice_month, CAST(i AS DOUBLE) AS identified_revenue, CAST(a AS DOUBLE) AS anonymous_revenue,
       CAST(a AS DOUBLE) / CAST(i + a AS DOUBLE) AS anonymous_share
FROM m"""

CANCELLATION_SUMMARY_SQL = f"""{WITH_PARSED}
SELECT CAST(last_day(_invoice_timestamp) AS DATE) AS invoice_month, count(*) AS cancelled_lines,
       count(DISTINCT _invoice_no) AS cancelled_invoices,
       {money_total('abs(_quantity) * _unit_price')} AS cancelled_value
FROM p
WHERE _invoice_no IS NOT NULL AND _invoice_timestamp IS NOT NULL AND _stock_code IS NOT NULL
  AND _quantity IS NOT NULL AND _unit_price IS NOT NULL AND _customer_id IS NOT NULL
  AND left(_invoice_no, 1) IN ('C', 'c')
GROUP BY 1"""

REVENUE_RECONCILIATION_SQL = f"""{WITH_FACT},
o AS (SELECT sum({money('line_revenue')}) AS t FROM fct GROUP BY invoice_no, invoice_month, customer_id),
m AS (SELECT sum({money('line_revenue')}) AS t FROM fct GROUP BY invoice_month),
c AS (SELECT sum({money('line_revenue')}) AS t FROM fct GROUP BY customer_id),
k AS (SELECT sum({money('line_revenue')}) AS t FROM fct GROUP BY invoice_month, country),
d AS (SELECT sum({money('line_revenue')}) AS t FROM fct GROUP BY stock_code, description),
totals AS (
    SELECT (SELECT sum({money('line_revenue')}) FROM fct) AS fact_total,
           (SELECT sum(t) FROM o) AS order_total, (SELECT sum(t) FROM m) AS mrr_total,
           (SELECT sum(t) FROM c) AS clv_total, (SELECT sum(t) FROM k) AS country_total,
           (SELECT sum(t) FROM d) AS product_total)
SELECT CAST(fact_total AS DOUBLE) AS fact_total, CAST(order_total AS DOUBLE) AS order_total,
       CAST(mrr_total AS DOUBLE) AS mrr_total, CAST(clv_total AS DOUBLE) AS clv_total,
       CAST(country_total AS DOUBLE) AS country_total, CAST(product_total AS DOUBLE) AS product_total,
       coalesce(greatest(fact_total, order_total, mrr_total, clv_total, country_total, product_total)
              - least(fact_total, order_total, mrr_total, clv_total, country_total, product_total)
              <= 1e-9 * greatest(abs(fact_total), abs(order_total), abs(mrr_total), abs(clv_total),
                                 abs(country_total), abs(product_total)), true) AS agree
FROM totals"""
