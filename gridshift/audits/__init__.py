"""Data quality reports for the landing zone and the raw table."""
