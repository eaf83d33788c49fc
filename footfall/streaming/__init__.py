"""Structured Streaming jobs that incrementally update stored tables.

No job uses a watermark, so late data is never dropped. A job's final output is independent of
arrival order, micro-batch boundaries and restarts.
"""
