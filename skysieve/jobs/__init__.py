"""Batch jobs that read files and update stored tables. Each is safe to rerun if interrupted."""
