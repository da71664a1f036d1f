"""Structured Streaming jobs whose stored results don't depend on batch boundaries or restarts."""
