"""Streams over support calls: the continuous enrichment load and caller sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.sessions import sessionize
from ledgerline.plans.calls import run_log
from ledgerline.plans.calls.load import calls_incremental_load
from ledgerline.sources import sinks
from ledgerline.sources.tables import RAW_SCHEMAS
from ledgerline.streaming.runner import file_stream, run_foreach_batch

SESSION_GAP_SECONDS = 30 * 60


def calls_stream_load(spark: SparkSession, source: str, employees: DataFrame, files: DataFrame,
                      target_path: str, state_path: str, checkpoint: str,
                      trigger: str = "availableNow", max_files_per_trigger: int | None = None,
                      wait: bool = True, audit_path: str | None = None):
    """New call files arrive as a stream; each micro-batch is one incremental load.

    Batches apply in arrival order against one target and cursor. Replaying a
    batch after a restart changes nothing: its calls are at or before the
    cursor (skipped) or upserted again with the same values.
    """
    stream = file_stream(spark, source, RAW_SCHEMAS["support_calls"], max_files_per_trigger)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        calls_incremental_load(spark, batch, employees, files, target_path, state_path, audit_path,
                               f"batch-{epoch_id}")

    return run_foreach_batch(stream, apply, checkpoint, trigger, wait=wait)


def calls_logged_load(spark: SparkSession, source: str, employees: DataFrame, files: DataFrame, base: str,
                      trigger: str = "availableNow", wait: bool = True):
    """One scheduled run over the calls that arrived since the last one, written to the run log.

    Everything that must outlast a run is under ``base``: the target, the log with its cursor,
    the audit tables and the stream's checkpoint. With ``trigger="availableNow"`` the run ends once it has
    caught up and is logged even if nothing arrived; with an interval such as ``"1 hour"`` the
    stream keeps running and logs each batch.
    """
    log = run_log.RunLog(spark, base)
    before = log.last()["run"]
    stream = file_stream(spark, source, RAW_SCHEMAS["support_calls"])

    def apply(batch: DataFrame, epoch_id: int) -> None:
        log.load(batch, employees, files, epoch_id)

    query = run_foreach_batch(stream, apply, f"{base}/checkpoint", trigger, wait=wait)
    if wait and trigger == "availableNow" and log.last()["run"] == before:
        log.add_idle_run()
    return query


def repeat_caller_sessions(calls: DataFrame) -> DataFrame:
    """Contact sessions per phone number (exact text), split by gaps over 30 minutes."""
    return sessionize(calls, "phone", "call_time", SESSION_GAP_SECONDS,
                      {"missed": (F.col("status") == "missed").cast("int")})


def repeat_caller_sessions_stream(spark: SparkSession, source: str, store_path: str,
                                  sessions_path: str, checkpoint: str,
                                  trigger: str = "availableNow",
                                  max_files_per_trigger: int | None = None, wait: bool = True):
    """Keep caller sessions current as calls stream in, late calls included.

    Each micro-batch upserts its calls into a call store keyed by call id
    (so a replayed batch adds nothing), then recomputes the sessions of the
    phones it touched from the store and replaces those phones' sessions.
    No call is dropped for lateness: a late call may merge two sessions.
    """
    stream = file_stream(spark, source, RAW_SCHEMAS["support_calls"], max_files_per_trigger)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        calls = batch.select("call_id", "phone", "call_time", "status").dropDuplicates(["call_id"])
        sinks.keyed_upsert(spark, calls, store_path, ["phone", "call_id"],
                           sinks.bucket_of(["phone"]))
        touched = calls.select("phone").distinct()
        store = sinks.read_parts_of(spark, store_path, touched)
        fresh = repeat_caller_sessions(store.join(touched, "phone", "left_semi"))
        sinks.keyed_upsert(spark, fresh, sessions_path, ["phone"],
                           sinks.bucket_of(["phone"]))

    return run_foreach_batch(stream, apply, checkpoint, trigger, wait=wait)
