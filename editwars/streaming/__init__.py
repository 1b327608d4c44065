"""Structured Streaming versions of the ingest jobs.

Each job reads a landing folder of Parquet files as a stream, keeps its
progress in a checkpoint, and writes every micro-batch to its own folder of
an update log (``batch=<id>``), overwriting it if the batch is replayed
after a restart, so output is exactly once. The current table is the log
compacted: the newest update per key.
"""
