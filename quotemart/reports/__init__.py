"""Reporting queries on the star schema: rankings, trends, market totals and dashboard extracts."""
