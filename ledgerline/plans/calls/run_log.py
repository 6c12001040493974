"""A lasting log of the recurring call load, which is also its cursor.

A run writes its target first and then one row of the log. That row holds the new cursor, so
the log and the cursor can't disagree: a run that stops before its row starts again from the
old cursor and upserts the same calls; one that stops after it is found in the log and not applied
again. Rejected files and orphaned calls are kept beside the target, in one folder for each run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.calls.load import load_after_cursor
from ledgerline.session import path_exists
from ledgerline.sources import sinks

LOG_SCHEMA = ("run int, batch bigint, arrived bigint, late bigint, orphaned bigint, enriched bigint, "
              "files_rejected bigint, cursor_after timestamp_ntz, target_rows bigint")


class RunLog:
    """The log, target and audit tables under one folder; one run at a time may write them."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.path = f"{base.rstrip('/')}/run_log"
        self.target = f"{base.rstrip('/')}/support_call_enriched"

    def read(self) -> DataFrame:
        """One row for each run, in ``LOG_SCHEMA``; ``batch`` is the stream's number of it."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.path)

    def last(self, batch: int | None = None) -> Row:
        """Latest run (0 before the first), its cursor and target rows, and whether ``batch`` was applied."""
        return self.read().agg(
            F.coalesce(F.max("run"), F.lit(0)).alias("run"), F.max("cursor_after").alias("cursor"),
            F.coalesce(F.max_by("target_rows", "run"), F.lit(0)).alias("target_rows"),
            F.coalesce(F.max(F.col("batch").eqNullSafe(F.lit(batch))), F.lit(False)).alias("applied")).first()

    def load(self, calls: DataFrame, employees: DataFrame, files: DataFrame, batch: int) -> None:
        """Apply one batch of arrived calls and log it; a batch in the log is left alone."""
        last = self.last(batch)
        if last["applied"]:
            return
        arrived = calls.count()
        done = load_after_cursor(self.spark, calls, employees, files, self.target, last["cursor"],
                                 f"{self.target}-audit", f"batch-{batch}")
        held = sinks.read_keyed(self.spark, self.target).count() if sinks.keyed_exists(self.spark, self.target) else 0
        self._add(last["run"] + 1, batch, arrived, arrived - done.calls_detected,
                  done.calls_detected - done.rows_enriched, done.rows_enriched, done.files_rejected,
                  done.cursor_after, held)

    def add_idle_run(self) -> None:
        """Log a run for which no calls arrived."""
        last = self.last()
        self._add(last["run"] + 1, None, 0, 0, 0, 0, 0, last["cursor"], last["target_rows"])

    def _add(self, *row) -> None:
        # one file, which appears whole when the write commits
        self.spark.createDataFrame([row], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)
