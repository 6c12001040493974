"""Audits of the call load: calls it never enriched, and telephony files that reached no call."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.plans.calls.telephony import file_name_for, telephony_validate
from ledgerline.session import shared_dir


def calls_missed_by_cursor(calls: DataFrame, employees: DataFrame, target: DataFrame,
                           cursor_after_first_run) -> DataFrame:
    """Calls absent from the target: 'orphan' (unknown employee) or 'late'.

    A late call arrived after a run had already moved the cursor past its
    call_time, so no later run reads it; resetting the cursor replays it.
    """
    missing = calls.join(target.select("call_id"), "call_id", "left_anti")
    known = employees.select("employee_id").distinct().withColumn("_known", F.lit(True))
    return (missing.join(known, "employee_id", "left")
            .select("call_id", "call_time",
                    F.when(F.col("_known").isNull(), F.lit("orphan")).otherwise(F.lit("late")).alias("reason")))


def telephony_files_unused(files: DataFrame, calls: DataFrame, employees: DataFrame) -> DataFrame:
    """Every file whose record no enriched call gets, with the first reason for it.

    A file is read when its name is that of a call, but its record goes to the call that it
    names inside. So it may be 'unrequested', rejected (the reason of the validation), name an 'unknown_call' or
    one whose employee is unknown ('orphan'), or be 'outranked' by another file that names the same call.
    """
    requests = calls.select("call_id", "call_time", file_name_for(F.col("call_id")).alias("file_name"))
    shared_dir(files.sparkSession)
    # each body is checked once; what later steps need of it is small
    read = telephony_validate(files.join(requests, "file_name"), ["call_time", "file_name"]).select(
        "file_name", "call_id", "call_time", "file_call_id", "duration_sec", "reject_reason").checkpoint(eager=True)
    known = employees.select("employee_id").distinct().withColumn("known", F.lit(True))
    owners = calls.join(known, "employee_id", "left").select(
        F.col("call_id").alias("file_call_id"), F.coalesce("known", F.lit(False)).alias("known"))
    first = (read.where("reject_reason IS NULL").groupBy("file_call_id")
             .agg(F.max_by("call_id", F.struct("call_time", "call_id")).alias("first")))
    reason = (F.when(F.col("reject_reason").isNotNull(), F.col("reject_reason"))
              .when(F.col("known").isNull(), F.lit("unknown_call"))
              .when(~F.col("known"), F.lit("orphan"))
              .when(F.col("first") != F.col("call_id"), F.lit("outranked")))
    judged = read.join(owners, "file_call_id", "left").join(first, "file_call_id", "left")
    unrequested = files.join(requests, "file_name", "left_anti").select(
        "file_name", F.lit(None).cast("bigint").alias("claimed_call_id"), F.lit(None).cast("int").alias("duration_sec"),
        F.lit("unrequested").alias("reason"))
    return (judged.select("file_name", F.col("file_call_id").alias("claimed_call_id"), "duration_sec", reason.alias("reason"))
            .where("reason IS NOT NULL").unionByName(unrequested))
