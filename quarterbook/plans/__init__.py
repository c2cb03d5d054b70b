"""Batch jobs that discover, unpack, consolidate, summarize, load and export filings."""
