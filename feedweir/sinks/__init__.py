"""Table sinks. All writes are idempotent, so retries never create duplicate rows."""
