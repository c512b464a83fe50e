"""Score a stream with a lexicon that changes while the stream runs.

All versions are kept in one table. Each message is scored with the newest version
published at or before its own publish time, so its score doesn't depend on when a
batch ran, and a repeated batch uses the versions that it had before. A new version
takes effect from the next micro-batch on; nothing needs a restart.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from postlens.operators import annotate, enrich
from postlens.operators.params import Lexicon
from postlens.sources.batches import append_batch, append_batches, is_committed, read_batches
from postlens.sources.tables import SCHEMAS

VERSIONS = T.StructType(
    [
        T.StructField("version", T.IntegerType()),
        T.StructField("published_at", T.TimestampType()),
        *SCHEMAS["lexicon"].fields,
    ]
)
SCORED = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("lexicon_version", T.IntegerType()),
        T.StructField("polarity", T.DoubleType()),
        T.StructField("magnitude", T.DoubleType()),
    ]
)


class VersionExists(ValueError):
    """A published version can't be changed, as scores refer to it."""


def publish_lexicon(words: DataFrame, path: str, version: int, published_at: datetime.datetime | None = None) -> None:
    """Store ``words`` as a version that holds from ``published_at`` on; None: from the start."""
    if is_committed(words.sparkSession, path, f"version-{version}"):
        raise VersionExists(f"lexicon version {version} was published before")
    at = F.lit(published_at).cast("timestamp").alias("published_at")
    rows = words.select(F.lit(version).alias("version"), at, *SCHEMAS["lexicon"].names)
    append_batch(rows, path, f"version-{version}", ["version", "published_at"])


def scored_by_version(messages: DataFrame, versions: DataFrame) -> DataFrame:
    """``message_id, lexicon_version, polarity, magnitude`` for every row of ``messages``.

    Only the versions in force during the messages' publish times are loaded. Rows
    without a text have no scores; rows older than all versions have no version.
    """
    starts = sorted(
        (tuple(r) for r in versions.select("published_at", "version").distinct().collect()),
        key=lambda v: (v[0] is not None, v[0] or datetime.datetime.min, v[1]),
    )
    version = F.lit(None).cast("int")
    for start, number in starts:
        in_force = F.lit(True) if start is None else F.col("publish_time") >= F.lit(start)
        version = F.when(in_force, number).otherwise(version)
    used = [r[0] for r in messages.select(version).distinct().collect()]
    posts = enrich.with_post_fields(messages.select("message_id", "data", version.alias("lexicon_version")))
    together = messages.sparkSession.createDataFrame([], SCORED)
    for number in used:
        lex = Lexicon.from_table(versions.where(F.col("version") == F.lit(number)))
        rows = annotate.annotate_text(posts.where(F.col("lexicon_version").eqNullSafe(F.lit(number))), lex)
        scores = [F.when(F.col("lexicon_version").isNotNull(), F.col(n)).alias(n) for n in ("polarity", "magnitude")]
        together = together.union(rows.select("message_id", "lexicon_version", *scores))
    return together


def versioned_scores(messages: DataFrame, lexicons: str, out: str, checkpoint: str) -> DataStreamWriter:
    """Append the scores of a stream of messages, by the lexicon versions stored at ``lexicons``."""

    def score(batch: DataFrame, key: str) -> DataFrame:
        return scored_by_version(batch, read_batches(batch.sparkSession, lexicons, VERSIONS))

    return append_batches(messages, out, checkpoint, score)


def read_scores(spark: SparkSession, out: str) -> DataFrame:
    """One row for each message: redelivered rows are equal, and so are their scores."""
    return read_batches(spark, out, SCORED).dropDuplicates(["message_id"])
