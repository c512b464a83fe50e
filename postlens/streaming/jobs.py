"""Streaming jobs: collector, enrichment, quarantine and running analyses.

Each job is a function of a streaming DataFrame plus output folders, built
from the same operators as the batch jobs, and returns a ready
``DataStreamWriter``.  Jobs that append, and running totals, add each
micro-batch's rows once to a table of committed batches (``sources.batches``),
whatever the size of their parameter tables.  The running word ranking keeps its
state in the checkpoint and rewrites its result after every micro-batch.  No job
here uses a watermark or deduplication: late and repeated rows are kept, as in the
batch results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from postlens.operators import admission, enrich, stored
from postlens.operators.params import Lexicon, TopicAliases, TrackTerms
from postlens.operators.rank import top_k
from postlens.operators.rows import keep
from postlens.sources.batches import append_batches, read_batches, stream_batches
from postlens.sources.streams import result_per_batch
from postlens.sources.tables import SCHEMAS

INGEST_TOTALS = T.StructType([T.StructField(n, T.LongType()) for n in ("n_seen", "n_admitted", "n_invalid")])
TOPIC_COUNTS = T.StructType([T.StructField("topic", T.StringType()), T.StructField("n_rows", T.LongType())])


def _ingest_counts() -> list:
    return [
        F.count(F.lit(1)).alias("n_seen"),
        F.count_if(F.col("is_admitted")).alias("n_admitted"),
        F.count_if(~F.col("is_object")).alias("n_invalid"),
    ]


def _classified(feed: DataFrame, terms: TrackTerms):
    """The feed, and how to classify one of its batches.

    Compiled keywords are matched in the stream itself, which publishes each
    micro-batch's counts with the query progress as the observed metric
    ``ingest``. A larger keyword table is joined to each batch, without the metric.
    """
    if terms.compiled:
        return admission.classified(feed, terms).observe("ingest", *_ingest_counts()), lambda batch: batch
    return feed, lambda batch: admission.classified(batch, terms)


def collector(feed: DataFrame, terms: TrackTerms, out: str, checkpoint: str) -> DataStreamWriter:
    """Admit feed lines and publish them as messages to the table ``out``."""
    lines, classify = _classified(feed, terms)

    def publish(batch: DataFrame, key: str) -> DataFrame:
        admitted = keep(classify(batch), F.col("is_admitted"))
        return admission.with_envelope(admission.as_messages(admitted), key)

    return append_batches(lines, out, checkpoint, publish)


def ingest_totals(feed: DataFrame, terms: TrackTerms, out: str, checkpoint: str) -> DataStreamWriter:
    """Store the lines seen, admitted and invalid of each micro-batch; see ``read_ingest_totals``."""
    lines, classify = _classified(feed, terms)
    return append_batches(lines, out, checkpoint, lambda batch, key: classify(batch).agg(*_ingest_counts()))


def read_ingest_totals(spark: SparkSession, out: str) -> DataFrame:
    """Totals over all batches that ``ingest_totals`` has stored."""
    sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in INGEST_TOTALS.names]
    return read_batches(spark, out, INGEST_TOTALS).agg(*sums)


def enrichment(messages: DataFrame, lex: Lexicon, table: str, checkpoint: str) -> DataStreamWriter:
    """Append typed enriched rows to ``table``, partitioned by ``event_date``."""
    return append_batches(
        messages, table, checkpoint, lambda batch, key: enrich.enrich_typed(batch, lex), ["event_date"]
    )


def enrichment_of_table(
    spark: SparkSession, messages: str, lex: Lexicon, table: str, checkpoint: str, batches_per_trigger: int | None = None
) -> DataStreamWriter:
    """Enrich the messages that ``collector`` publishes to the table ``messages``, as they come."""
    commits, rows_of = stream_batches(spark, messages, SCHEMAS["post_messages"], batches_per_trigger)
    return append_batches(
        commits, table, checkpoint, lambda new, key: enrich.enrich_typed(rows_of(new), lex), ["event_date"]
    )


def dead_letter_quarantine(messages: DataFrame, out: str, checkpoint: str) -> DataStreamWriter:
    """Append messages the enrichment cannot process to a quarantine table."""
    return append_batches(messages, out, checkpoint, lambda batch, key: enrich.dead_letters(batch))


def sentiment_rows(enriched: DataFrame, aliases: TopicAliases, out: str, checkpoint: str) -> DataStreamWriter:
    """Append one sentiment row per city-tagged usable post of the growing table."""

    def rows(posts: DataFrame, key: str) -> DataFrame:
        return stored.sentiment_rows(stored.with_topic(stored.usable_rows(posts), aliases))

    return append_batches(enriched, out, checkpoint, rows)


def topic_counts(enriched: DataFrame, aliases: TopicAliases, out: str, checkpoint: str) -> DataStreamWriter:
    """Store each micro-batch's usable rows per topic; see ``read_topic_counts``."""

    def counts(posts: DataFrame, key: str) -> DataFrame:
        rows = stored.with_topic(stored.usable_rows(posts), aliases)
        return rows.groupBy("topic").agg(F.count(F.lit(1)).alias("n_rows"))

    return append_batches(enriched, out, checkpoint, counts)


def read_topic_counts(spark: SparkSession, out: str) -> DataFrame:
    """Usable rows per topic over all batches that ``topic_counts`` has stored."""
    return read_batches(spark, out, TOPIC_COUNTS).groupBy("topic").agg(F.sum("n_rows").alias("n_rows"))


def top_words(enriched: DataFrame, pos: str, total: int, out: str, checkpoint: str) -> DataStreamWriter:
    """Running counts of words tagged ``pos``; each batch rewrites the current top ``total``."""
    toks = stored.token_rows(stored.usable_rows(enriched), pos, with_topic_col=False)
    counts = toks.groupBy("content").agg(F.count(F.lit(1)).alias("count"))

    def rank(batch: DataFrame) -> DataFrame:
        return top_k(batch, total).select("rank", "content", "count")

    return result_per_batch(counts, out, checkpoint, finish=rank)
