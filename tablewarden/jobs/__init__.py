"""Batch jobs that modify stored tables. All jobs are safe to rerun or restart."""
