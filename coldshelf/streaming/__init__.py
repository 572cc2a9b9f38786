"""Structured Streaming versions of the jobs. Each is idempotent, so a redelivered batch is applied only once."""
