"""Streaming jobs that maintain tables incrementally.

These jobs must not drop late data, which rules out watermarks, and without watermarks Spark's in-memory state
would grow unbounded. Each job therefore keeps its state in date-partitioned tables, and each micro-batch
identifies the affected keys and appends only the changes. Applying a batch is idempotent, which gives
exactly-once results when restarting from a checkpoint.
"""
