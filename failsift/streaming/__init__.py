"""Structured Streaming jobs that update stored tables exactly once, even across restarts."""
