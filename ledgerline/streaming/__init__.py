"""Structured Streaming jobs.

All streams read Parquet files with an explicit schema, checkpoint their
offsets (and any Spark state) under a checkpoint folder, and write through
``foreachBatch`` into keyed tables with idempotent upserts: re-applying a
micro-batch after a failure rewrites the same rows, so a restart from the
checkpoint neither loses nor doubles a record.
"""
