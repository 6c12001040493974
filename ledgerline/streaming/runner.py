"""Start a file stream and run it with an hourly or run-until-caught-up trigger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def file_stream(spark: SparkSession, source: str, schema: str, max_files_per_trigger: int | None = None,
                fmt: str = "parquet") -> DataFrame:
    """A stream over the files of a folder (or over one file, given by path).

    The file source lists folders, so a single file is named through a glob
    that matches only it.
    """
    if _is_file(spark, source):
        source = f"{source[:-1]}[{source[-1]}]"
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source)


def run_foreach_batch(stream: DataFrame, apply, checkpoint: str, trigger: str = "availableNow",
                      output_mode: str = "append", name: str | None = None,
                      wait: bool = True) -> StreamingQuery:
    """Run ``apply(batch_df, epoch_id)`` per micro-batch.

    ``trigger`` is ``"availableNow"`` (process what is there, then stop) or a
    processing-time interval such as ``"1 hour"``.
    """
    writer = (stream.writeStream.foreachBatch(apply).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if trigger == "availableNow" \
        else writer.trigger(processingTime=trigger)
    query = writer.start()
    if wait and trigger == "availableNow":
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
    return query
