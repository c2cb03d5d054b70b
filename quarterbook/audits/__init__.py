"""Data quality audits that report dropped records and internal inconsistencies."""
