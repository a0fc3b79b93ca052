"""Warehouse jobs and reports, composed from the operators.

A function that takes ``(spark, source_dir)`` is a query: it computes its result from the source
feeds alone. If it writes tables, it also takes a ``warehouse_dir``, which defaults to a new
scratch directory. The ``.sql`` file of the same name is an independent reference implementation
for DuckDB.
"""
