"""The vehicle report and data quality checks built on the sales system's tables."""
