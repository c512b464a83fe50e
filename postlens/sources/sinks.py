"""Batch table sinks: create a table with a fixed schema if absent, then append.

Tables are Parquet folders, optionally registered in the session catalog as
external tables over the same folder.  An append writes new files and never
rewrites earlier ones, so readers of the table keep working while it grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def ensure_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    partition_by: list[str] | None = None,
    name: str | None = None,
) -> None:
    """Create an empty table at ``path`` with ``schema`` unless one is there."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        w = spark.createDataFrame([], schema).write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)
    if name:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet{parts} LOCATION '{path}'"
        )


def append_table(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    schema: T.StructType,
    partition_by: list[str] | None = None,
    name: str | None = None,
) -> None:
    """Append ``df`` (cast to ``schema``) to the table at ``path``, creating it if needed."""
    ensure_table(spark, path, schema, partition_by, name)
    out = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    if partition_by:
        # few files for each partition; a very large one is still split over tasks
        out = out.hint("rebalance", *partition_by)
    w = out.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    if name and partition_by:
        spark.sql(f"MSCK REPAIR TABLE {name}")


def read_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table written by ``append_table`` with its columns in declared order."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def write_quarantine(df: DataFrame, path: str) -> None:
    """Append rows set aside for inspection (rejected lines, dead letters) to ``path``."""
    df.write.mode("append").parquet(path)
