"""Structured Streaming versions of the incremental loads.

Each job reads a folder of landed Parquet files as a stream, keeps its
running state in Spark's checkpointed state store and writes every
micro-batch's changed rows to a log folder named by batch id.  A replayed
batch after a failure overwrites its own folder, so the sink is
exactly-once, and the current result is the latest version of each key.
After each run the log is folded into a snapshot of those latest versions,
so reading the result costs the key count plus the newest batches, not the
whole history.
"""
