"""The whole ingest as one chain of streams, and the upkeep of the table it fills.

Feed lines are collected into a table of messages, and the messages are enriched
into a table of posts. Both are tables of committed batches, so each step can stop
anywhere and go on later: a micro-batch that was interrupted is written again and
appears once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import enrich
from postlens.operators.params import Lexicon, TrackTerms
from postlens.plans.stream_jobs import TYPED_SCHEMA
from postlens.sources.batches import append_batch, compact, files_of, name_table, read_batches
from postlens.sources.streams import stream_table
from postlens.sources.tables import read_table
from postlens.streaming import jobs
from postlens.streaming.runtime import new_run_dir, run_available

#: Name under which the collected posts are found in the session's catalog.
COLLECTED_POSTS = "collected_posts"


def ingest(spark: SparkSession, feed: DataFrame, terms: TrackTerms, lex: Lexicon, out: str, name: str) -> None:
    """Take the feed lines that are there now all the way to the table ``name``.

    ``out`` keeps the messages, the posts and both checkpoints; call this again
    with the same folder to go on with the lines that came since.
    """
    if not spark.catalog.tableExists(name):
        name_table(spark, f"{out}/posts", TYPED_SCHEMA, name)
    run_available(jobs.collector(feed, terms, f"{out}/messages", f"{out}/collector"))
    run_available(jobs.enrichment_of_table(spark, f"{out}/messages", lex, f"{out}/posts", f"{out}/enricher"))
    name_table(spark, f"{out}/posts", TYPED_SCHEMA, name)


def feed_to_enriched_table(spark: SparkSession, folder: str) -> DataFrame:
    """Collect, publish and enrich the landed feed; return the posts by the table's name."""
    terms = TrackTerms.from_table(read_table(spark, folder, "track_terms"))
    lex = Lexicon.from_table(read_table(spark, folder, "lexicon"))
    out = new_run_dir(spark, "feed_to_enriched_table")
    ingest(spark, stream_table(spark, folder, "feed_records"), terms, lex, out, COLLECTED_POSTS)
    columns = ["message_id", "payload", "text", "event_time", "event_date", "polarity", "magnitude", "tokens"]
    return spark.table(COLLECTED_POSTS).select(columns)


def append_by_week(messages: DataFrame, lex: Lexicon, table: str) -> None:
    """Enrich messages into ``table`` in one append for each week of publishing."""
    week = F.date_trunc("week", "publish_time")
    for row in messages.select(week.alias("week")).distinct().orderBy("week").collect():
        batch = messages.where(week.eqNullSafe(F.lit(row.week)))
        append_batch(enrich.enrich_typed(batch, lex), table, f"week-{row.week}".replace(":", ""), ["event_date"])


def compact_enriched_table(spark: SparkSession, folder: str) -> DataFrame:
    """Fill the typed table week by week, merge its small files, and count what each date has."""
    table = new_run_dir(spark, "compact_enriched_table") + "/posts"
    lex = Lexicon.from_table(read_table(spark, folder, "lexicon"))
    append_by_week(read_table(spark, folder, "post_messages"), lex, table)
    compact(spark, table, TYPED_SCHEMA, ["event_date"])
    files = files_of(read_batches(spark, table, TYPED_SCHEMA), ["event_date"])
    return files.groupBy("event_date").agg(F.sum("n_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_files"))
