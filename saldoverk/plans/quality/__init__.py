"""Data quality checks on the books."""
