"""Long-running Structured Streaming jobs.

Each job reads a table folder as a stream with a declared schema, or takes
a streaming DataFrame of the same shape (such as a Kafka topic parsed with
``activity.parse_startup_messages``), keeps its progress in a
checkpoint under the shared folder, and writes through ``foreachBatch``
into keyed tables whose batches replace themselves on replay.  A job
restarted from its checkpoint therefore neither loses nor doubles rows.
"""
