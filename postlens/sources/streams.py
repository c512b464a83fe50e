"""Streaming sources, and the sink of running results.

A stream reads a landing folder of Parquet or JSON-lines files with a fixed
schema.  The file source tracks which files it has consumed in the query's
checkpoint; ``sources.batches`` appends each micro-batch once, so a job stopped
and restarted from its checkpoint neither loses nor repeats rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from postlens.sources.tables import SCHEMAS


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Stream the files of ``folder`` (optionally only names matching ``glob``)."""
    reader = spark.readStream.schema(schema).format(fmt)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream a named table kept as ``<folder>/<name>.parquet``, a file or a folder of files.

    The path is a pattern that fits this name alone: the file source takes a
    plain path for a folder, and a pattern for either.
    """
    path = f"{folder.rstrip('/')}/{name}.parque[t]"
    return read_stream(spark, path, SCHEMAS[name], None, max_files_per_trigger)


def stream_landing(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream a landing folder of Parquet files holding rows of table ``name``."""
    return read_stream(spark, folder, SCHEMAS[name], "*.parquet", max_files_per_trigger)


def stream_feed_lines(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream landed raw feed text files, one record per line.

    Columns ``value`` (the line) and ``received_at``, the processing time of
    the micro-batch that read it (text files carry no arrival time).
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).withColumn("received_at", F.current_timestamp())


def result_per_batch(df: DataFrame, path: str, checkpoint: str, finish=None) -> DataStreamWriter:
    """Write the full result of every micro-batch as a new folder under ``path``.

    For running aggregates in complete mode: batch ``n`` writes
    ``path/batch=n/attempt=<id>``, and nothing already written is changed or
    removed.  A batch replayed after a failure writes the same rows as a new
    attempt; ``read_latest`` reads one attempt of the newest batch, so the
    result is always one consistent version.  ``finish`` may transform the
    batch result (for example rank it) before it is written.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        out = finish(batch) if finish else batch
        attempt = uuid.uuid4().hex
        out.write.mode("errorifexists").parquet(f"{path}/batch={batch_id}/attempt={attempt}")

    return (
        df.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )


def read_latest(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The newest complete result written by ``result_per_batch`` at ``path``.

    Only committed attempts are visible (the file committer publishes a
    folder's files when its write job commits); of the newest batch the first
    attempt by name is read.
    """
    full = T.StructType(schema.fields + [T.StructField("batch", T.LongType()), T.StructField("attempt", T.StringType())])
    versions = spark.read.schema(full).parquet(path)
    newest = versions.select("batch", "attempt").distinct().orderBy(F.col("batch").desc(), "attempt").limit(1)
    return versions.join(F.broadcast(newest), ["batch", "attempt"]).select(*schema.names)
