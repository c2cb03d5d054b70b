"""Statistical models of operators and their filings."""
