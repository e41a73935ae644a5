"""Structured Streaming jobs: the feeds arrive as files in folders, one micro-batch at a time.

Every job takes streaming DataFrames (see :func:`feed_stream`) plus sink and checkpoint
paths, and returns the started :class:`~pyspark.sql.streaming.StreamingQuery`.  Progress is
recorded in the checkpoint folder, so a stopped job restarts where it left off; every sink
is either Spark's exactly-once file sink or a ``foreachBatch`` writer that overwrites the
partition of its own batch id, which makes a replayed batch harmless.
"""
