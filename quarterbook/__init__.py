"""Spark jobs that build validated tables and reports from health-plan operators' quarterly filings."""

__version__ = "0.1.0"
