"""Data quality checks: pre-load feed validation and post-load monitoring."""
