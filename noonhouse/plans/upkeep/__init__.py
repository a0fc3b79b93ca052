"""Fact table maintenance between refreshes: backfills, corrections, repairs and summaries."""
