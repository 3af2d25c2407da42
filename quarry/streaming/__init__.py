"""Structured Streaming versions of the counting and station jobs."""
