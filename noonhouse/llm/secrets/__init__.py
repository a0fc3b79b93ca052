"""Detect passwords, keys and tokens in documents."""
