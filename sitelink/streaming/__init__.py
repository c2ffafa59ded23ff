"""Structured Streaming jobs. Each takes streaming DataFrames and returns a StreamingQuery.

Per-key state is kept in Spark's state store, and each micro-batch writes only the rows it changes.
"""
