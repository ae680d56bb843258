"""Retail sales analytics on Apache Spark: clean invoice lines into a monthly
fact table and compute revenue, retention, order value, lifetime value,
product and country metrics and KPI reports.

Subpackages: `functions` (column expressions), `sources` (readers and table
storage), `operators` (cleaning and metrics as DataFrame functions), `plans`
(reports, request batches, the load job) and `streaming` (the delivery feed).
`tillroll.jobs` runs any of them over a folder of source tables.
"""

__version__ = "0.1.0"
