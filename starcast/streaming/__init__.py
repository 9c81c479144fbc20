"""Structured Streaming jobs that update versioned tables with exactly-once semantics."""
