"""Batch jobs that publish records or write, repair and purge tables."""
