"""Data quality reports for the feeds: constraint violations, corrupt payloads and message loss."""
