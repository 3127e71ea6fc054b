"""Incremental jobs over Structured Streaming.

Both jobs read a folder (or glob) of Parquet files as a stream, keep their
running state in the streaming checkpoint, and publish each micro-batch's
changed keys to folder ``batch_id=N``. A batch replayed after a failure or
restart recomputes identical rows from the same offsets and state, so the
current result - the latest row per key over all batch folders - is the
same however often a batch ran, and nothing written earlier is deleted.
"""
