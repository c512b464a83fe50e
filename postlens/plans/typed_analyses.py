"""Analyses over the typed enriched table: no JSON is parsed at query time.

The typed layout (written by the enrichment job or by the flat-to-typed
migration) stores tokens as ``array<struct<partOfSpeech, content>>`` and the
error as a column, so a ranking reads one array column, prunes partitions by
``event_date`` when a date range is given, and skips straight to the explode
and the partial count.  A typed row is usable when it has no error and its
tokens could be read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import enrich, stored
from postlens.operators.params import Lexicon, TopicAliases
from postlens.operators.rank import count_by, top_k
from postlens.plans.table_jobs import MIGRATED_SCHEMA, migrate_flat_to_typed
from postlens.sources.batches import append_batch, name_table
from postlens.sources.sinks import read_back
from postlens.sources.tables import read_table
from postlens.streaming.runtime import new_run_dir

#: Name under which the charts' posts are found in the session's catalog.
CHARTED_POSTS = "charted_posts"


def usable(typed: DataFrame, since: str | None = None, until: str | None = None) -> DataFrame:
    """Usable typed rows, optionally within ``event_date`` bounds (inclusive).

    Date bounds are partition filters: Spark reads only the matching folders.
    """
    cond: Column = F.col("error_kind").isNull() & F.col("tokens").isNotNull()
    if since is not None:
        cond = cond & (F.col("event_date") >= F.lit(since).cast("date"))
    if until is not None:
        cond = cond & (F.col("event_date") <= F.lit(until).cast("date"))
    return typed.filter(cond)


def top_words(typed: DataFrame, pos: str, total: int, **dates) -> DataFrame:
    """Top ``total`` lower-cased contents tagged ``pos`` over usable typed rows."""
    toks = stored.token_rows(usable(typed, **dates).select("tokens"), pos, with_topic_col=False)
    return top_k(count_by(toks, ["content"]), total).select("rank", "content", "count")


def labelled(typed: DataFrame, aliases: TopicAliases, **dates) -> DataFrame:
    """Usable typed rows with their topic."""
    return usable(typed, **dates).withColumn("topic", aliases.topic_of(stored.token_contents(F.col("tokens"))))


def top_words_by_topic(typed: DataFrame, aliases: TopicAliases, pos: str, total: int, **dates) -> DataFrame:
    """Top ``total`` lower-cased contents tagged ``pos`` for each topic that has aliases."""
    rows = labelled(typed, aliases, **dates).filter(F.col("topic").isin(aliases.topics))
    counts = count_by(stored.token_rows(rows, pos), ["topic", "content"])
    return top_k(counts, total, groups=["topic"]).select("topic", "rank", "content", "count")


def sentiment_points(typed: DataFrame, aliases: TopicAliases, **dates) -> DataFrame:
    """Topic and scores of each city-tagged usable row about a topic that has aliases."""
    in_city = (F.col("place.place_type") == "city") & F.col("place.full_name").isNotNull()
    rows = labelled(typed, aliases, **dates).filter(in_city & F.col("topic").isin(aliases.topics))
    return rows.select("topic", "polarity", "magnitude")


def candidate_charts(typed: DataFrame, aliases: TopicAliases) -> DataFrame:
    """The data of all charts in one table: ``nouns``, ``adjectives`` and ``sentiment``.

    Columns that a chart has no use for are NULL.
    """
    charts = [
        top_words(typed, "NOUN", 12).withColumn("chart", F.lit("nouns")),
        top_words_by_topic(typed, aliases, "ADJ", 10).withColumn("chart", F.lit("adjectives")),
        sentiment_points(typed, aliases).withColumn("chart", F.lit("sentiment")),
    ]
    together = charts[0]
    for chart in charts[1:]:
        together = together.unionByName(chart, allowMissingColumns=True)
    return together.select("chart", "topic", "rank", "content", "count", "polarity", "magnitude")


def messages_to_candidate_charts(spark: SparkSession, folder: str) -> DataFrame:
    """End to end: enrich the messages into a named typed table, and read all charts from it."""
    path = new_run_dir(spark, "candidate_charts") + "/table"
    lex = Lexicon.from_table(read_table(spark, folder, "lexicon"))
    rows = enrich.enrich_typed(read_table(spark, folder, "post_messages"), lex)
    append_batch(rows, path, "messages", ["event_date"])
    name_table(spark, path, rows.schema, CHARTED_POSTS)
    aliases = TopicAliases.from_table(read_table(spark, folder, "topic_aliases"))
    return candidate_charts(spark.table(CHARTED_POSTS), aliases)


def topic_counts(typed: DataFrame, aliases: TopicAliases, **dates) -> DataFrame:
    """Usable typed rows per topic."""
    return labelled(typed, aliases, **dates).groupBy("topic").agg(F.count(F.lit(1)).alias("n_rows"))


def typed_top_nouns(spark: SparkSession, folder: str, total: int = 12) -> DataFrame:
    """End to end: migrate the stored table to the typed layout, then rank nouns from it.

    The ranking reads only the typed ``tokens`` and error columns. A post that
    quotes the service exception is no error in the typed layout, so it counts.
    """
    path = new_run_dir(spark, "typed_top_nouns") + "/table"
    migrate_flat_to_typed(spark, read_table(spark, folder, "enriched_posts"), path)
    return top_words(read_back(spark, path, MIGRATED_SCHEMA), "NOUN", total)
