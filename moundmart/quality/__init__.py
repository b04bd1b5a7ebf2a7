"""Data quality checks for the star schema, and reports on why rows are missing from the mart."""
