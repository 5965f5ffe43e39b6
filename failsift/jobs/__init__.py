"""Batch jobs that publish files or update stored tables. All jobs are safe to rerun."""
