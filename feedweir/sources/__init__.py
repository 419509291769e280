"""Data sources: broker topics, directories of landed messages and CSV files."""
