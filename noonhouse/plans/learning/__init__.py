"""Models trained on warehouse data. Each is fitted to aggregates rather than raw rows."""
