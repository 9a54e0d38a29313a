"""Structured Streaming jobs. Each takes a message stream and its output tables, and returns a streaming query."""
