"""DuckDB SQL restating the KPI report for the sample filter over `retail_lines`."""

from __future__ import annotations

from tillroll.operators.metrics_sql import _CALENDAR
from tillroll.operators.filters import SAMPLE_FILTER
from tillroll.operators.sqlparts import money

_KPIS = f"""{_CALENDAR},
lines AS (SELECT * FROM fct WHERE {SAMPLE_FILTER.sql()}),
rm AS (SELECT invoice_month, sum({money('line_revenue')}) AS t FROM lines GROUP BY 1),
inv AS (SELECT invoice_no, sum({money('line_revenue')}) AS t FROM lines GROUP BY 1),
cv AS (SELECT CAST(sum({money('line_revenue')}) AS DOUBLE) AS v FROM lines GROUP BY customer_id),
cr AS (SELECT v, row_number() OVER (ORDER BY v) AS rn, count(*) OVER () AS n FROM cv),
pr AS (SELECT sum({money('line_revenue')}) AS t FROM lines GROUP BY stock_code, description),
kpi AS (
    SELECT (SELECT CAST(arg_max(t, invoice_month) AS DOUBLE) FROM rm) AS current_mrr,
           (SELECT arg_max(retention_rate, invoice_month) FROM calendar) AS latest_retention,
           (SELECT CASE WHEN count(*) = 0 THEN NULL ELSE CAST(sum(t) AS DOUBLE) / count(*) END FROM inv) AS aov,
           (SELECT (max(v) FILTER (WHERE rn = (n + 1) // 2) + max(v) FILTER (WHERE rn = n // 2 + 1)) / 2
              FROM cr) AS median_clv,
           (SELECT CAST(max(t) AS DOUBLE) FROM pr) AS top_product_revenue)"""

KPI_SNAPSHOT_SQL = f"{_KPIS}\nSELECT * FROM kpi"

KPI_DISPLAY_SQL = f"""{_KPIS}
SELECT CASE WHEN current_mrr IS NULL THEN 'N/A' ELSE '£' || format('{{:,.0f}}', current_mrr) END AS mrr_text,
       CASE WHEN latest_retention IS NULL THEN 'N/A'
            ELSE format('{{:.1f}}', latest_retention * 100) || '%' END AS retention_text,
       CASE WHEN aov IS NULL THEN 'N/A' ELSE '£' || format('{{:,.2f}}', aov) END AS aov_text,
       CASE WHEN median_clv IS NULL THEN 'N/A' ELSE '£' || format('{{:,.0f}}', median_clv) END AS median_clv_text,
       CASE WHEN top_product_revenue IS NULL THEN 'N/A'
            ELSE '£' || format('{{:,.0f}}', top_product_revenue) END AS top_product_text
FROM kpi"""

REPORT_TABLES_SQL = f"""{_KPIS},
country_lines AS (SELECT * FROM fct WHERE {SAMPLE_FILTER.sql()}),
top AS (SELECT stock_code, description, sum({money('line_revenue')}) AS t FROM lines GROUP BY 1, 2
        ORDER BY t DESC, stock_code ASC NULLS LAST, description ASC NULLS LAST LIMIT 10)
SELECT 'mrr' AS section, strftime(invoice_month, '%Y-%m-%d') AS key, CAST(t AS DOUBLE) AS value FROM rm
UNION ALL
SELECT 'retention', strftime(invoice_month, '%Y-%m-%d'), retention_rate FROM calendar
UNION ALL
SELECT 'top_products', stock_code || ' - ' || substring(coalesce(description, ''), 1, 20), CAST(t AS DOUBLE) FROM top
UNION ALL
SELECT 'country', country, {'CAST(sum(' + money('line_revenue') + ') AS DOUBLE)'} FROM country_lines GROUP BY country
UNION ALL
SELECT 'kpi', k, v FROM kpi
    UNPIVOT INCLUDE NULLS (v FOR k IN (current_mrr, latest_retention, aov, median_clv, top_product_revenue))"""
