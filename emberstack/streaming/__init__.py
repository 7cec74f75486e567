"""Structured Streaming versions of the releases, maintained as input rows arrive."""
