"""Streaming jobs run over the tables of a folder, to completion.

Each function streams its input table with a fixed schema, runs the job with
``availableNow`` (all input present, then stop), and returns the job's output
folder read back as a batch DataFrame.  Outputs and checkpoints go to a new
folder under the session's checkpoint folder; running a job again on the same
folders resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from postlens.operators.params import Lexicon, TopicAliases, TrackTerms
from postlens.sources.batches import read_batches
from postlens.sources.streams import read_latest, stream_table
from postlens.sources.tables import POST_PLACE, STORED_TOKEN, read_table
from postlens.streaming import jobs
from postlens.streaming.runtime import new_run_dir, run_available

# Typed enriched table; ``event_date`` is also the partition column.
TYPED_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("text", T.StringType()),
        T.StructField("place", POST_PLACE),
        T.StructField("polarity", T.DoubleType()),
        T.StructField("magnitude", T.DoubleType()),
        T.StructField("tokens", T.ArrayType(STORED_TOKEN)),
        T.StructField("payload", T.StringType()),
        T.StructField("error_kind", T.StringType()),
        T.StructField("error_message", T.StringType()),
    ]
)


def read_typed(spark: SparkSession, path: str) -> DataFrame:
    """Read a typed enriched table, columns in their declared order."""
    return read_batches(spark, path, TYPED_SCHEMA)


def run_enrichment(spark: SparkSession, source: DataFrame, lex: Lexicon, out: str) -> None:
    """Run the enrichment stream from ``source`` into ``out``/table to completion."""
    run_available(jobs.enrichment(source, lex, f"{out}/table", f"{out}/checkpoint"))


def enrich_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the message topic into the typed table; return the table."""
    out = new_run_dir(spark, "enrich_messages")
    lex = Lexicon.from_table(read_table(spark, folder, "lexicon"))
    run_enrichment(spark, stream_table(spark, folder, "post_messages"), lex, out)
    return read_typed(spark, f"{out}/table")


def stream_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the message topic into the dead-letter quarantine; return it."""
    out = new_run_dir(spark, "stream_dead_letters")
    run_available(
        jobs.dead_letter_quarantine(
            stream_table(spark, folder, "post_messages"), f"{out}/quarantine", f"{out}/checkpoint"
        )
    )
    schema = T.StructType.fromDDL("message_id string, payload string, error_kind string")
    return read_batches(spark, f"{out}/quarantine", schema)


def collect_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed feed through the collector; return the published messages."""
    out = new_run_dir(spark, "collect_feed")
    terms = TrackTerms.from_table(read_table(spark, folder, "track_terms"))
    run_available(
        jobs.collector(stream_table(spark, folder, "feed_records"), terms, f"{out}/messages", f"{out}/checkpoint")
    )
    schema = "data string, id_str string, text string, created_at_attr string, received_at timestamp"
    return read_batches(spark, f"{out}/messages", T.StructType.fromDDL(schema))


def ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed and keep running totals; return the final totals."""
    out = new_run_dir(spark, "ingest_counts")
    terms = TrackTerms.from_table(read_table(spark, folder, "track_terms"))
    run_available(
        jobs.ingest_totals(stream_table(spark, folder, "feed_records"), terms, f"{out}/totals", f"{out}/checkpoint")
    )
    return jobs.read_ingest_totals(spark, f"{out}/totals")


def _aliases(spark: SparkSession, folder: str) -> TopicAliases:
    return TopicAliases.from_table(read_table(spark, folder, "topic_aliases"))


def stream_sentiment_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the enriched table into sentiment rows; return the sink."""
    out = new_run_dir(spark, "stream_sentiment_rows")
    aliases = _aliases(spark, folder)
    run_available(
        jobs.sentiment_rows(stream_table(spark, folder, "enriched_posts"), aliases, f"{out}/rows", f"{out}/checkpoint")
    )
    schema = "place string, topic string, polarity double, magnitude double"
    return read_batches(spark, f"{out}/rows", T.StructType.fromDDL(schema))


def stream_topic_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running usable-row counts per topic over the streamed enriched table."""
    out = new_run_dir(spark, "stream_topic_counts")
    run_available(
        jobs.topic_counts(
            stream_table(spark, folder, "enriched_posts"), _aliases(spark, folder), f"{out}/counts", f"{out}/checkpoint"
        )
    )
    return jobs.read_topic_counts(spark, f"{out}/counts")


def stream_top_nouns(spark: SparkSession, folder: str, total: int = 12) -> DataFrame:
    """Running top nouns over the streamed enriched table."""
    out = new_run_dir(spark, "stream_top_nouns")
    run_available(
        jobs.top_words(stream_table(spark, folder, "enriched_posts"), "NOUN", total, f"{out}/top", f"{out}/checkpoint")
    )
    schema = T.StructType.fromDDL("rank int, content string, count bigint")
    return read_latest(spark, f"{out}/top", schema)
