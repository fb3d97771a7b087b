"""Structured Streaming jobs that keep stored tables up to date.

No job sets a watermark, because rows can arrive weeks late and must still be included.
Spark checkpoints offsets and state, and every sink writes idempotently by batch id, so a job
can be stopped at any point and restarted without losing or duplicating rows.
"""
