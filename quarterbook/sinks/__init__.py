"""Writers for downstream systems: CSV, ZIP, JSON and Parquet folders, and relational databases."""
