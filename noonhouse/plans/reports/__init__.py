"""Warehouse reports: sales by client, product, store and territory."""
