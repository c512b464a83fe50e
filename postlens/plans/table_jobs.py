"""Batch jobs that write tables: flat enrichment and the flat-to-typed migration.

Both create their target with a fixed schema when it is absent, then append.
The typed layout parses the post and its tokens once at write time, so later
analyses read columns instead of parsing JSON again, and it is partitioned by
``event_date`` so date filters prune whole folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions import jsonfn
from postlens.functions.timefn import parse_feed_time
from postlens.operators import enrich, stored
from postlens.operators.params import Lexicon
from postlens.sources.sinks import append_table, read_back
from postlens.sources.tables import POST_PLACE, SCHEMAS, STORED_TOKEN, read_table
from postlens.streaming.runtime import new_run_dir

FLAT_SCHEMA = SCHEMAS["enriched_posts"]

# Typed layout of the stored table, as migrated from the flat layout.
MIGRATED_SCHEMA = T.StructType(
    [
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


def write_flat_enrichment(
    spark: SparkSession, messages: DataFrame, lex: Lexicon, path: str, name: str | None = None
) -> None:
    """Enrich messages and append them to the flat four-column table at ``path``."""
    append_table(spark, enrich.enrich_flat(messages, lex), path, FLAT_SCHEMA, name=name)


def enrich_messages_flat(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich the message topic into a new flat table; return the table."""
    path = new_run_dir(spark, "enrich_messages_flat") + "/table"
    lex = Lexicon.from_table(read_table(spark, folder, "lexicon"))
    write_flat_enrichment(spark, read_table(spark, folder, "post_messages"), lex, path)
    return read_back(spark, path, FLAT_SCHEMA)


def typed_from_flat(flat: DataFrame) -> DataFrame:
    """Typed rows of a flat enriched table, one per row, repeats kept.

    A row fails when ``tweet_object`` is not JSON: ``error_kind`` is ``service``
    when it carries the service exception marker, else ``other``, and the text
    moves to ``error_message``. The JSON text ``null`` is no failure, nor is a
    post that quotes the marker.
    """
    post = jsonfn.parse(F.col("tweet_object"))
    df = flat.withColumn("_v", post)
    v = F.col("_v")
    event_time = parse_feed_time(jsonfn.string_at(v, "$.created_at"))
    failed = v.isNull()
    kind = F.when(
        failed,
        F.when(F.col("tweet_object").contains(stored.ERROR_MARKER), F.lit("service")).otherwise(
            F.lit("other")
        ),
    )
    return df.select(
        jsonfn.string_at(v, "$.id_str").alias("id"),
        event_time.alias("event_time"),
        enrich.utc_date(event_time).alias("event_date"),
        jsonfn.string_at(v, "$.text").alias("text"),
        F.struct(
            jsonfn.string_at(v, "$.place.country_code").alias("country_code"),
            jsonfn.string_at(v, "$.place.place_type").alias("place_type"),
            jsonfn.string_at(v, "$.place.full_name").alias("full_name"),
        ).alias("place"),
        "polarity",
        "magnitude",
        stored.stored_tokens(F.col("syntax")).alias("tokens"),
        F.when(~failed, F.col("tweet_object")).alias("payload"),
        kind.alias("error_kind"),
        F.when(failed, F.col("tweet_object")).alias("error_message"),
    )


def migrate_flat_to_typed(spark: SparkSession, flat: DataFrame, path: str, name: str | None = None) -> None:
    """Append the typed form of a flat table to ``path``, partitioned by ``event_date``.

    The flat table is only read, so it stays readable by the flat analyses.
    """
    append_table(spark, typed_from_flat(flat), path, MIGRATED_SCHEMA, ["event_date"], name)


def flat_to_typed_table(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate the stored flat table into a new typed table; return the table."""
    path = new_run_dir(spark, "flat_to_typed_table") + "/table"
    migrate_flat_to_typed(spark, read_table(spark, folder, "enriched_posts"), path)
    return read_back(spark, path, MIGRATED_SCHEMA)
