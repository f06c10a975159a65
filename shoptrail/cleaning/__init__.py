"""Event cleaning rules and data quality reports for raw and stored events."""
