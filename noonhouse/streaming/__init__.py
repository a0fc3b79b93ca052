"""Streaming loads that process new files, publish each micro-batch atomically, and then stop.

Each job reads a landing directory and can be restarted at any time. The queries that take
``(spark, source_dir)`` replay a stored feed through one of these jobs.
"""
