"""Noonhouse keeps a sales warehouse up to date with Spark: clients, products, then sales."""

__version__ = "0.1.0"
