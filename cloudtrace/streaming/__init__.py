"""Incremental maintenance of current-state tables from arriving change-log files (Structured Streaming)."""
