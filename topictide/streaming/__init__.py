"""Structured Streaming jobs.

Each ``start_*`` function takes a stream, its sinks and a checkpoint directory, and returns the running query. Spark
replays an incomplete batch after a restart and every sink skips batches it has already committed, which gives
exactly-once semantics. An error in a model or a sink fails the query instead of dropping the batch.
"""
