"""Structured Streaming jobs that incrementally update stored tables.

A correction can apply to any month, so the streams use no watermarks and never drop late data. Sinks are keyed by
micro-batch ID, which makes writes idempotent when Spark replays a batch after a failure. Each stored table is
therefore tied to one stream checkpoint: a new checkpoint resets the batch IDs and requires new tables.
"""
