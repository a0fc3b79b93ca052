"""Detect verbatim and edited copies of benchmark items in training documents."""
