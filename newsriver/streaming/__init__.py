"""Structured Streaming versions of the collect, load and report jobs."""
