"""Where streaming jobs keep their sinks and checkpoints, and how they run.

Jobs write under the session's ``spark.checkpoint.dir`` - on a cluster a
shared folder every executor and a restarted driver can reach.  Only a local
session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


class NoCheckpointDir(RuntimeError):
    """The session names no shared folder for checkpoints and sinks."""


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs: the session's checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise NoCheckpointDir("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="postlens-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of a job (sink, checkpoint, quarantine)."""
    root = work_root(spark)
    path = f"{root.rstrip('/')}/postlens/{job}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def run_available(writer: DataStreamWriter) -> StreamingQuery:
    """Process all input available now in micro-batches, then stop.

    Run again later with the same checkpoint, the job resumes with the input
    that arrived since; committed batches are not written again.
    """
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    return q
