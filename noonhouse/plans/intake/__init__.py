"""Ingest the daily delimited export files from stand-alone tills."""
