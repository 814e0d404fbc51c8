"""Feed ingestion: file parsing, row cleaning and data quality checks."""
