"""Incremental forms of the demand, weather and store-directory jobs.

Streams read landing folders (or a stored table) with the declared schemas, keep
their state in Structured Streaming checkpoints, and write through ``foreachBatch``
into epoch-partitioned upsert logs, so a restarted query neither loses nor repeats
a batch: re-running epoch N overwrites exactly the folder epoch N wrote.
"""
