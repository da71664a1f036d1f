"""Data quality checks for invalid, late, missing or duplicate records in the feed, history export and silver."""
