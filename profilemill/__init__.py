"""Ingest, protect and report on user profiles with Spark."""

__version__ = "0.1.0"
