"""Structured Streaming versions of the incremental jobs.

Per-key state that Spark can keep lives in the streaming state store: streaming
``dropDuplicates`` and ``groupBy`` aggregations in update mode, restored from the
query's checkpoint after a restart. What a sink receives is appended to a change log,
one folder per micro-batch (rewritten when a batch is rerun), and the current table is
the newest row per key. So each batch writes only the rows it changes, and a stopped
stream resumes after the last committed batch without loss or double counting.
"""
