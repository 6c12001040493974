"""When a caller whom nobody answered was next spoken to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import phone_digits
from ledgerline.operators.following import with_next_event


def missed_call_recovery(calls: DataFrame) -> DataFrame:
    """For each missed inbound call or voicemail, the next completed call with the same number, in either direction."""
    completed = F.col("status") == "completed"
    missed = (F.col("direction") == "inbound") & F.col("status").isin("missed", "voicemail")
    rows = calls.where(completed | missed).select("call_id", "call_time", "direction", "status",
                                                  phone_digits(F.col("phone")).alias("number"))
    answer = F.when(completed & F.col("call_time").isNotNull(), F.struct("call_time", "call_id", "direction"))
    found = with_next_event(rows, "number", "call_time", answer, missed, "answer")
    wait = F.unix_micros(F.col("answer.call_time").cast("timestamp")) - F.unix_micros(F.col("call_time").cast("timestamp"))
    return found.select("call_id", "call_time", F.col("answer.call_id").alias("recovered_by"),
                        F.col("answer.direction").alias("recovered_direction"), (wait / 60e6).alias("wait_min"))
