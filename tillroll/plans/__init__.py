"""Composite jobs: the KPI report, report-request batches, metric views and the warehouse load."""
