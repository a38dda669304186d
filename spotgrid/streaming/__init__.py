"""Structured Streaming jobs that update tables incrementally as rows arrive.

Corrections can arrive weeks late and must not be dropped, so no watermark could safely expire
state. The queries are therefore stateless: each micro-batch is merged into stored tables, reading
only the affected partitions.
"""
