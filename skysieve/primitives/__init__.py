"""Primitives that keep order-dependent operations parallel on skewed data.

A window or join on ``satellite_id`` alone sends all rows of a hot key to a single task. The
operators use these functions instead, which compute the same results over many small partitions.
"""
