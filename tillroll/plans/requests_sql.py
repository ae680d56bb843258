"""DuckDB SQL restating the per-request report batch, by joining every line to every request."""

from __future__ import annotations

from tillroll.operators.metrics_sql import _CALENDAR
from tillroll.operators.sqlparts import money, money_total

_REQUEST_LINES = f"""{_CALENDAR},
req AS (SELECT request_id, last_day(start_date) AS fm, last_day(end_date) AS lm, countries,
               CASE WHEN retention_mode = 'as_written' THEN 'as_written' ELSE 'calendar' END AS mode,
               coalesce(top_n, 10) AS top_n
        FROM report_requests),
rl AS (SELECT r.request_id, f.* FROM req r JOIN fct f
         ON f.invoice_month BETWEEN r.fm AND r.lm
        AND (r.countries IS NULL OR len(r.countries) = 0 OR coalesce(list_contains(r.countries, f.country), false))),
prod AS (SELECT request_id, stock_code, description, {money_total('line_revenue')} AS total_revenue,
                row_number() OVER (PARTITION BY request_id ORDER BY {money_total('line_revenue')} DESC,
                                   stock_code ASC NULLS LAST, description ASC NULLS LAST) AS position
         FROM rl GROUP BY 1, 2, 3),
top AS (SELECT p.* FROM prod p JOIN req r USING (request_id) WHERE p.position <= r.top_n),
rm AS (SELECT request_id, invoice_month, sum({money('line_revenue')}) AS t FROM rl GROUP BY 1, 2),
inv AS (SELECT request_id, invoice_no, sum({money('line_revenue')}) AS t FROM rl GROUP BY 1, 2),
cv AS (SELECT request_id, CAST(sum({money('line_revenue')}) AS DOUBLE) AS v FROM rl GROUP BY request_id, customer_id),
cr AS (SELECT request_id, v, row_number() OVER (PARTITION BY request_id ORDER BY v) AS rn,
              count(*) OVER (PARTITION BY request_id) AS n FROM cv),
latest AS (SELECT 'calendar' AS mode, (SELECT arg_max(retention_rate, invoice_month) FROM calendar) AS lr
           UNION ALL
           SELECT 'as_written', (SELECT arg_max(retention_rate, invoice_month) FROM as_written)),
kpi AS (
    SELECT r.request_id,
           (SELECT CAST(arg_max(t, invoice_month) AS DOUBLE) FROM rm WHERE rm.request_id = r.request_id) AS current_mrr,
           l.lr AS latest_retention,
           (SELECT CASE WHEN count(*) = 0 THEN NULL ELSE CAST(sum(t) AS DOUBLE) / count(*) END
              FROM inv WHERE inv.request_id = r.request_id) AS aov,
           (SELECT (max(v) FILTER (WHERE rn = (n + 1) // 2) + max(v) FILTER (WHERE rn = n // 2 + 1)) / 2
              FROM cr WHERE cr.request_id = r.request_id) AS median_clv,
           (SELECT max(total_revenue) FROM prod WHERE prod.request_id = r.request_id) AS top_product_revenue
    FROM req r JOIN latest l USING (mode))"""

MRR_PER_REQUEST_SQL = f"""{_REQUEST_LINES}
SELECT request_id, invoice_month, CAST(t AS DOUBLE) AS mrr FROM rm"""

REVENUE_BY_COUNTRY_PER_REQUEST_SQL = f"""{_REQUEST_LINES}
SELECT request_id, country, {money_total('line_revenue')} AS revenue FROM rl GROUP BY 1, 2"""

TOP_PRODUCTS_PER_REQUEST_SQL = f"""{_REQUEST_LINES}
SELECT request_id, CAST(position AS INTEGER) AS position, stock_code, description, total_revenue,
       stock_code || ' - ' || substring(coalesce(description, ''), 1, 20) AS label
FROM top"""

KPI_SNAPSHOT_PER_REQUEST_SQL = f"""{_REQUEST_LINES}
SELECT request_id, current_mrr, latest_retention, aov, median_clv, top_product_revenue FROM kpi"""

REPORT_TABLES_PER_REQUEST_SQL = f"""{_REQUEST_LINES}
SELECT request_id, 'mrr' AS section, strftime(invoice_month, '%Y-%m-%d') AS key, CAST(t AS DOUBLE) AS value FROM rm
UNION ALL
SELECT r.request_id, 'retention', strftime(s.invoice_month, '%Y-%m-%d'), s.retention_rate
FROM req r JOIN (SELECT 'calendar' AS mode, * FROM calendar
                 UNION ALL SELECT 'as_written', * FROM as_written) s USING (mode)
UNION ALL
SELECT request_id, 'top_products', stock_code || ' - ' || substring(coalesce(description, ''), 1, 20), total_revenue
FROM top
UNION ALL
SELECT request_id, 'country', country, {money_total('line_revenue')} FROM rl GROUP BY request_id, country
UNION ALL
SELECT request_id, 'kpi', k, v FROM kpi
    UNPIVOT INCLUDE NULLS (v FOR k IN (current_mrr, latest_retention, aov, median_clv, top_product_revenue))"""
