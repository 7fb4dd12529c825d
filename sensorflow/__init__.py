"""sensorflow: keyed sensor and text processing on Spark DataFrames and Structured Streaming.

The library turns raw sensor readings and text lines into typed tables, routes and merges them,
computes per-key running aggregates, time, count and session windows with late-data handling,
and writes results to files, message topics, key-value stores and databases.

Every operator is a plain ``DataFrame -> DataFrame`` function, so jobs compose with
``df.transform``. Ordered per-key work takes an explicit order column (``seq``), because a
DataFrame has no row order of its own.
"""

__all__ = ["session"]
