"""Affiliate commission accounting on Apache Spark."""

__version__ = "0.1.0"
