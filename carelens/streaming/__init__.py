"""Incremental jobs over arriving files, built on Structured Streaming.

Each job reads a file stream with a declared schema and processes every
micro-batch with ``foreachBatch``. A micro-batch only writes partitions
named by its batch id or recomputed from stored inputs, so re-running a
batch after a failure (which Structured Streaming does from its checkpoint)
rewrites the same files instead of adding rows twice.
"""
