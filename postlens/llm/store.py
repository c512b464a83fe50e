"""Intermediate results that survive the loss of an executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from postlens.streaming.runtime import new_run_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df`` from a Parquet table written just now.

    The table lies in a new folder under ``spark.checkpoint.dir``, which all
    executors share, so its rows aren't computed again whatever happens later.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
