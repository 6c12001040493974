"""Runnable jobs: each takes (spark, root) where root holds the raw tables.

A job reads the raw Parquet tables under ``root`` and returns the lazy result
DataFrame; nothing is collected. Jobs that write tables put them under the
session's shared folder (``spark.checkpoint.dir``) and return them read back.
"""
