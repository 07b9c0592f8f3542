"""Structured Streaming jobs that update stored tables with exactly-once semantics across restarts.

Each ``start_`` function returns the running query. By default, it processes the available input
and stops, which suits scheduled runs; with ``every="1 minute"`` it keeps running at that interval.
"""
