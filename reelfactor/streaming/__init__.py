"""Structured Streaming jobs.

Each job has a ``start_*`` function that takes streaming DataFrames and returns the running query,
and a ``stream_*`` function that processes all available data in the service's tables and returns
the result. Late data is never dropped, so no job sets a watermark. No job uses the state store
either: each micro-batch looks up earlier results in a table, reading only the buckets it touches.
"""
