"""Structured Streaming versions of the batch jobs, each safe to stop and restart."""
