"""Structured Streaming jobs.

Each ``start_*`` function takes topics and a store and returns the running query. Functions that
take ``(spark, data_dir)`` run the same job over landed messages and return its stored output.
"""
