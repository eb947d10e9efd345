"""Read-only data quality jobs. Each returns its findings as rows."""
