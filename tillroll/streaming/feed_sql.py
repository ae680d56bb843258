"""DuckDB SQL restating the delivery-feed queries over `line_arrivals` (and the export)."""

from __future__ import annotations

from tillroll.operators.cleaning import (
    CLEAN_RETAIL_LINES_SQL,
    CLEAN_WORKBOOK_LINES_SQL,
    FACT_PROJECTION_SQL,
    _parsed_lines_sql,
)
from tillroll.operators.sqlparts import money, money_total

PARSED_ARRIVALS_SQL = _parsed_lines_sql("line_arrivals", typed=False)

_CURRENT = f"""WITH p AS ({PARSED_ARRIVALS_SQL}),
cur AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY _invoice_no, line_no ORDER BY seq DESC) = 1),
feed AS (SELECT {FACT_PROJECTION_SQL}, line_no, seq FROM cur WHERE _reason IS NULL)"""

CURRENT_FEED_LINES_SQL = f"""{_CURRENT}
SELECT invoice_no, line_no, stock_code, description, quantity, invoice_timestamp, invoice_month, unit_price,
       line_revenue, customer_id, country, seq
FROM feed"""

FEED_MONTHLY_REVENUE_SQL = f"""{_CURRENT}
SELECT invoice_month, {money_total('line_revenue')} AS mrr FROM feed GROUP BY 1"""

FEED_MONTHLY_ACTIVE_SQL = f"""{_CURRENT}
SELECT invoice_month, count(DISTINCT customer_id) AS active_customers FROM feed GROUP BY 1"""

FEED_DAILY_REVENUE_LATE_CUT_SQL = f"""WITH p AS ({PARSED_ARRIVALS_SQL}),
on_time AS (SELECT * FROM p WHERE _invoice_timestamp IS NOT NULL
                              AND arrived_at <= _invoice_timestamp + INTERVAL 7 DAY),
cur AS (SELECT * FROM on_time
        QUALIFY coalesce(lead(arrived_at) OVER (PARTITION BY _invoice_no, line_no ORDER BY seq)
                         > _invoice_timestamp + INTERVAL 7 DAY, true))
SELECT CAST(_invoice_timestamp AS DATE) AS invoice_date, {money_total('_quantity * _unit_price')} AS revenue,
       count(*) AS lines
FROM cur WHERE _reason IS NULL GROUP BY 1"""

MERGED_FACT_AS_OF_CUTOFF_SQL = f"""WITH p AS ({PARSED_ARRIVALS_SQL}),
cur AS (SELECT * FROM p WHERE arrived_at < TIMESTAMP '2023-06-01 00:00:00'
        QUALIFY row_number() OVER (PARTITION BY _invoice_no, line_no ORDER BY seq DESC) = 1),
feed AS (SELECT {FACT_PROJECTION_SQL}, line_no FROM cur WHERE _reason IS NULL),
export AS ({CLEAN_RETAIL_LINES_SQL})
SELECT invoice_no, CAST(NULL AS INTEGER) AS line_no, stock_code, description, quantity, invoice_timestamp,
       invoice_month, unit_price, line_revenue, customer_id, country FROM export
UNION ALL
SELECT invoice_no, line_no, stock_code, description, quantity, invoice_timestamp, invoice_month, unit_price,
       line_revenue, customer_id, country FROM feed"""

MONTHLY_REVENUE_AS_OF_CLOSE_SQL = f"""WITH p AS ({PARSED_ARRIVALS_SQL}),
d AS (SELECT CAST(last_day(_invoice_timestamp) AS DATE) AS invoice_month, _quantity * _unit_price AS rev,
             _reason IS NULL AS passes, arrived_at,
             lead(arrived_at) OVER (PARTITION BY _invoice_no, line_no ORDER BY seq) AS next_arrival
      FROM p),
f AS (SELECT *, arrived_at < CAST(invoice_month + INTERVAL 1 DAY AS TIMESTAMP)
                AND (next_arrival IS NULL OR next_arrival >= CAST(invoice_month + INTERVAL 1 DAY AS TIMESTAMP))
                AS at_close,
             next_arrival IS NULL AS final
      FROM d WHERE passes),
m AS (SELECT invoice_month,
             coalesce(sum(CASE WHEN at_close THEN {money('rev')} END), 0) AS c,
             coalesce(sum(CASE WHEN final THEN {money('rev')} END), 0) AS fin
      FROM f GROUP BY 1 HAVING bool_or(at_close OR final))
SELECT invoice_month, CAST(c AS DOUBLE) AS revenue_at_close, CAST(fin AS DOUBLE) AS revenue_final,
       CAST(fin - c AS DOUBLE) AS restatement
FROM m"""

FEED_QUALITY_DAILY_SQL = f"""WITH p AS ({PARSED_ARRIVALS_SQL}),
w AS (SELECT arrived_at,
             lag(seq) OVER k IS NOT NULL AS repeat,
             (InvoiceNo IS DISTINCT FROM lag(InvoiceNo) OVER k OR StockCode IS DISTINCT FROM lag(StockCode) OVER k
              OR Description IS DISTINCT FROM lag(Description) OVER k OR Quantity IS DISTINCT FROM lag(Quantity) OVER k
              OR InvoiceDate IS DISTINCT FROM lag(InvoiceDate) OVER k OR UnitPrice IS DISTINCT FROM lag(UnitPrice) OVER k
              OR CustomerID IS DISTINCT FROM lag(CustomerID) OVER k OR Country IS DISTINCT FROM lag(Country) OVER k)
              AS differs,
             coalesce(arrived_at > _invoice_timestamp + INTERVAL 7 DAY, false) AS late
      FROM p WINDOW k AS (PARTITION BY _invoice_no, line_no ORDER BY seq))
SELECT CAST(arrived_at AS DATE) AS arrival_date, count(*) AS deliveries,
       count(*) FILTER (WHERE repeat) AS repeats, count(*) FILTER (WHERE repeat AND differs) AS changed,
       count(*) FILTER (WHERE late) AS late
FROM w GROUP BY 1"""

COMBINED_FACT_TABLE_SQL = f"""{_CURRENT}
SELECT *, 'retail_lines' AS source FROM ({CLEAN_RETAIL_LINES_SQL})
UNION ALL
SELECT *, 'workbook_lines' FROM ({CLEAN_WORKBOOK_LINES_SQL})
UNION ALL
SELECT invoice_no, stock_code, description, quantity, invoice_timestamp, invoice_month, unit_price, line_revenue,
       customer_id, country, 'line_arrivals' FROM feed"""
