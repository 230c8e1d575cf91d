"""Incremental ELT and analytics for short-term-rental feeds, built on PySpark."""

__version__ = "0.2.0"
