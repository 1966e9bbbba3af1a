"""Structured Streaming jobs. Each can be restarted at any point with exactly-once results."""
