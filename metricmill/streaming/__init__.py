"""Structured Streaming jobs that incrementally update output tables.

State that grows only with time, such as 15-minute counts, lives in Spark's state store. For state
that grows with users or posts and may never expire, each micro-batch is aggregated independently
and merged into the output table, so its cost depends on batch size rather than on history.
"""
