"""Batch jobs that load and maintain the data lake. Each is safe to rerun after a failure."""
