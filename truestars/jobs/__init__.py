"""Batch jobs that write tables. Each is idempotent and can be resumed after an interruption."""
