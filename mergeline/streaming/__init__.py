"""Structured Streaming versions of the registry jobs."""
