"""Data sources and sinks: source feeds, warehouse storage and scratch space."""
