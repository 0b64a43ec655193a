"""Data quality reports on what the jobs in each layer silently reject, drop or restate."""
