"""Structured Streaming jobs that update tables incrementally as events arrive."""
