"""Ingest JSON or CSV streams and files into typed, linked and validated tables with Spark."""

__version__ = "0.2.0"
